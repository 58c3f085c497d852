SELECT make_timestamp(CAST(floor(stime / 3600) AS BIGINT) * 3600000000) AS hour_start,
       coalesce(attack_cat, 'Normal') AS attack_cat,
       count(*) AS flows,
       count(*) FILTER (label = 1) AS attacks,
       CAST(coalesce(sum(sbytes), 0) AS BIGINT) AS bytes_sent
FROM network_traffic
WHERE stime IS NOT NULL
GROUP BY ALL
