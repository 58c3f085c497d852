WITH attacks AS (
    SELECT srcip, dstip, stime, count(*) AS flows
    FROM network_traffic
    WHERE label = 1 AND srcip <> dstip AND stime IS NOT NULL
    GROUP BY ALL
), followed AS (
    SELECT DISTINCT inbound.srcip AS origin, onward.*
    FROM attacks AS inbound
    JOIN attacks AS onward ON onward.srcip = inbound.dstip
    WHERE onward.dstip <> inbound.srcip AND onward.stime > inbound.stime AND onward.stime - inbound.stime <= 3600
)
SELECT origin, srcip AS "pivot", dstip AS target, CAST(sum(flows) AS BIGINT) AS onward_flows,
       min(stime) AS first_onward_stime
FROM followed
GROUP BY ALL
