SELECT CASE WHEN abs(stime) < 253402300800 THEN make_timestamp(CAST(trunc(stime * 1000000) AS BIGINT)) END AS started_at,
       CASE WHEN abs(ltime) < 253402300800 THEN make_timestamp(CAST(trunc(ltime * 1000000) AS BIGINT)) END AS ended_at,
       srcip, dstip, coalesce(attack_cat, 'Normal') AS attack_cat
FROM network_traffic
WHERE label = 1
