WITH sources AS (
    SELECT srcip, count(*) AS flows, count(*) FILTER (label = 1) AS attacks, sum(sbytes) AS sent,
           list(DISTINCT coalesce(attack_cat, 'Normal')) AS categories
    FROM network_traffic
    GROUP BY ALL
)
SELECT srcip,
       flows AS total_connections,
       attacks AS attack_connections,
       CAST(100 * attacks // flows AS DOUBLE) AS attack_rate,
       CAST(sent AS BIGINT) AS total_bytes_sent,
       array_to_string(list_sort(categories), ', ') AS attack_types
FROM sources
ORDER BY attacks DESC, srcip NULLS LAST
LIMIT 20
