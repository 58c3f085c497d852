WITH changes AS (
    SELECT dstip, unnest([stime, ltime]) AS moment, unnest([1, -1]) AS change
    FROM network_traffic
    WHERE dstip IS NOT NULL AND ltime >= stime
), levels AS (
    SELECT dstip, moment, change, sum(change) OVER (PARTITION BY dstip ORDER BY moment, change DESC) AS level
    FROM changes
)
SELECT dstip, count(*) AS flows, CAST(max(level) AS BIGINT) AS peak_open,
       first(moment ORDER BY level DESC, moment) AS peak_stime
FROM levels
WHERE change = 1
GROUP BY ALL
