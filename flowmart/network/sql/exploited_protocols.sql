WITH protocols AS (
    SELECT proto, count(*) AS flows, count(*) FILTER (label = 1) AS attacks,
           avg(dur) AS duration, avg(sbytes) AS sent, avg(dbytes) AS received
    FROM network_traffic
    GROUP BY ALL
)
SELECT proto,
       flows AS total_connections,
       attacks AS attack_count,
       CAST(100 AS DOUBLE) AS attack_rate,
       round(duration, 4) AS avg_duration,
       CAST(round(sent) AS BIGINT) AS average_bytes_sent,
       CAST(round(received) AS BIGINT) AS average_bytes_downloaded
FROM protocols
WHERE flows > 100
ORDER BY flows DESC, proto NULLS LAST
LIMIT 20
