WITH RECURSIVE attacks AS (
    SELECT srcip, dstip, stime
    FROM network_traffic
    WHERE label = 1 AND srcip IS NOT NULL AND dstip IS NOT NULL AND stime IS NOT NULL
), origins AS (
    SELECT srcip FROM attacks GROUP BY srcip ORDER BY count(*) DESC, srcip LIMIT 20
), reach (host, arrival) AS (
    SELECT srcip, CAST('-infinity' AS DOUBLE) FROM origins
    UNION
    SELECT dstip, min(stime) FROM reach JOIN attacks ON srcip = host AND stime > arrival GROUP BY dstip
)
SELECT host, isinf(min(arrival)) AS is_origin, CASE WHEN isfinite(min(arrival)) THEN min(arrival) END AS reached_stime
FROM reach
GROUP BY host
