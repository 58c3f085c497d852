WITH hosts AS (
    SELECT dstip, count(*) AS flows, count(*) FILTER (label = 1) AS attacks, count(DISTINCT srcip) AS sources,
           list(DISTINCT coalesce(attack_cat, 'Normal')) AS categories
    FROM network_traffic
    GROUP BY ALL
)
SELECT dstip,
       flows AS total_connections,
       attacks AS attack_count,
       ((20000 * attacks + flows) // (2 * flows)) / 100 AS attack_rate,
       array_to_string(list_sort(categories), ', ') AS attack_types,
       sources AS unique_attackers
FROM hosts
WHERE attacks > 5
ORDER BY sources DESC, dstip NULLS LAST
LIMIT 20
