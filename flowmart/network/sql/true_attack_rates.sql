WITH cells AS (
    SELECT label,
           unnest(['hour', 'srcip', 'dstip', 'dsport', 'proto', 'service']) AS dimension,
           unnest([CAST((CAST(floor(stime / 3600) AS BIGINT) % 24 + 24) % 24 AS VARCHAR),
                   srcip, dstip, dsport, proto, service]) AS value
    FROM network_traffic
)
SELECT dimension, value, count(*) AS flows, count(*) FILTER (label = 1) AS attacks,
       ((20000 * attacks + flows) // (2 * flows)) / 100 AS attack_rate
FROM cells
GROUP BY dimension, value
