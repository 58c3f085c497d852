WITH measures AS (
    SELECT CAST(COLUMNS(* EXCLUDE (srcip, sport, dstip, dsport, proto, state, service, attack_cat, stime, ltime))
                AS DOUBLE)
    FROM network_traffic
    WHERE label IN (0, 1)
)
SELECT feature,
       count(value) AS flows,
       avg(value) FILTER (label = 0) AS mean_normal,
       avg(value) FILTER (label = 1) AS mean_attack,
       CASE WHEN isfinite(corr(value, label)) THEN corr(value, label) END AS correlation
FROM measures UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (label))))
GROUP BY ALL
