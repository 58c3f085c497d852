WITH protocols AS (
    SELECT proto, count(*) AS flows, count(*) FILTER (label = 1) AS attacks,
           avg(dur) AS mean, CAST(max(dur) AS DOUBLE) AS longest, stddev_samp(dur) AS deviation
    FROM network_traffic
    GROUP BY ALL
)
SELECT proto,
       flows AS usage_count,
       round(mean, 4) AS average_duration,
       round(CAST(printf('%.5e', longest * (1 + 1e-12)) AS DOUBLE)) AS maximum_duration,
       round(deviation) AS stdev_duration,
       attacks AS attack_count
FROM protocols
WHERE flows > 100
ORDER BY average_duration DESC NULLS FIRST, proto NULLS LAST
LIMIT 20
