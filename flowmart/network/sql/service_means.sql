SELECT service, avg(dur) AS mean_duration, CAST(round(avg(sbytes)) AS BIGINT) AS mean_bytes_sent
FROM network_traffic
GROUP BY ALL
