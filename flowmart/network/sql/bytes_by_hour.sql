SELECT CAST(hour(make_timestamp(CAST(floor(stime) AS BIGINT) * 1000000)) AS INTEGER) AS hour_of_day,
       CAST(sum(sbytes) AS BIGINT) AS bytes_sent,
       CAST(sum(dbytes) AS BIGINT) AS bytes_received
FROM network_traffic
WHERE stime IS NOT NULL
GROUP BY ALL
