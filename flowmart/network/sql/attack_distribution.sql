WITH categories AS (
    SELECT coalesce(attack_cat, 'Normal') AS category, count(*) AS flows,
           avg(dur) AS duration, avg(sbytes) AS sent, avg(dbytes) AS received
    FROM network_traffic
    GROUP BY ALL
)
SELECT category AS attack_cat,
       flows AS frequency,
       ((20000 * flows // (SELECT count(*) FROM network_traffic) + 1) // 2) / 100 AS percentage,
       round(duration, 2) AS avg_duration,
       CAST(round(sent) AS BIGINT) AS avg_bytes_sent,
       CAST(round(received) AS BIGINT) AS avg_bytes_downloaded
FROM categories
ORDER BY flows DESC, category
