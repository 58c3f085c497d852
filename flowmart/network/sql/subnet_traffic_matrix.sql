WITH located AS (
    SELECT label, sbytes, dbytes,
           list_transform([srcip, dstip], lambda address: CASE
               WHEN address IS NULL THEN 'unknown'
               WHEN regexp_full_match(address || '.', '((0|[1-9][0-9]?|1[0-9][0-9]|2[0-4][0-9]|25[0-5])[.]){4}')
                   THEN regexp_replace(address, '[0-9]+$', '0/24')
               ELSE 'other' END) AS subnets
    FROM network_traffic
)
SELECT subnets[1] AS src_subnet,
       subnets[2] AS dst_subnet,
       count(*) AS flows,
       count(*) FILTER (label = 1) AS attacks,
       CAST(coalesce(sum(sbytes), 0) AS BIGINT) AS bytes_sent,
       CAST(coalesce(sum(dbytes), 0) AS BIGINT) AS bytes_received
FROM located
GROUP BY ALL
