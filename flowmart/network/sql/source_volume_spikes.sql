WITH daily AS (
    SELECT srcip, DATE '1970-01-01' + CAST(floor(stime / 86400) AS INTEGER) AS day,
           CAST(coalesce(sum(sbytes), 0) AS BIGINT) AS bytes_sent
    FROM network_traffic
    GROUP BY ALL
)
SELECT today.srcip, today.day, today.bytes_sent, CAST(count(*) AS INTEGER) AS baseline_days,
       avg(earlier.bytes_sent) AS baseline_bytes
FROM daily AS today
JOIN daily AS earlier ON earlier.srcip = today.srcip AND today.day - earlier.day BETWEEN 1 AND 7
GROUP BY today.srcip, today.day, today.bytes_sent
HAVING count(*) >= 3 AND today.bytes_sent * count(*) > 5 * sum(earlier.bytes_sent)
