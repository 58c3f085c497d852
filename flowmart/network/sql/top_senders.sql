WITH sources AS (
    SELECT srcip, count(*) AS flows, count(*) FILTER (label = 1) AS attacks, sum(sbytes) AS sent, count(sbytes) AS sized
    FROM network_traffic
    GROUP BY ALL
)
SELECT srcip,
       flows AS total_connections,
       CAST(sent AS BIGINT) AS total_bytes_sent,
       CAST((2 * sent + sized) // (2 * sized) AS BIGINT) AS avg_bytes_sent,
       attacks AS attack_count
FROM sources
WHERE sent > 0
ORDER BY sent DESC, srcip NULLS LAST
LIMIT 20
