WITH contacts AS (
    SELECT srcip, dstip, dsport, stime, count(*) FILTER (label = 1) AS attacks,
           stime - lag(stime) OVER (PARTITION BY srcip, dstip, dsport ORDER BY stime) AS gap
    FROM network_traffic
    WHERE srcip IS NOT NULL AND dstip IS NOT NULL AND dsport IS NOT NULL AND stime IS NOT NULL
    GROUP BY srcip, dstip, dsport, stime
)
SELECT srcip, dstip, dsport, count(*) AS contacts, avg(gap) AS mean_gap,
       min(stime) AS first_stime, max(stime) AS last_stime, sum(attacks) > 0 AS has_attack
FROM contacts
GROUP BY ALL
HAVING count(*) >= 8 AND stddev_samp(gap) <= 0.1 * avg(gap)
