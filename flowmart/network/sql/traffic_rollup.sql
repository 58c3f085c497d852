WITH dated AS (
    SELECT * REPLACE (coalesce(attack_cat, 'Normal') AS attack_cat),
           DATE '1970-01-01' + CAST(floor(stime / 86400) AS INTEGER) AS day
    FROM network_traffic
)
SELECT CAST(4 - bit_count(grouping(day, proto, service, attack_cat)) AS INTEGER) AS depth,
       day, proto, service, attack_cat,
       count(*) AS flows,
       count(*) FILTER (label = 1) AS attacks,
       CAST(coalesce(sum(sbytes), 0) AS BIGINT) AS bytes_sent,
       CAST(coalesce(sum(dbytes), 0) AS BIGINT) AS bytes_received,
       count(DISTINCT srcip) AS sources
FROM dated
GROUP BY ROLLUP (day, proto, service, attack_cat)
HAVING count(*) > 0
