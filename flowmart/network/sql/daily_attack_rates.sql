SELECT DATE '1970-01-01' + CAST(floor(stime / 86400) AS INTEGER) AS day,
       CAST(100 * count(*) FILTER (label = 1) // count(*) AS DOUBLE) AS attack_rate
FROM network_traffic
WHERE stime IS NOT NULL
GROUP BY ALL
