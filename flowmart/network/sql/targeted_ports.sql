WITH ports AS (
    SELECT dsport, proto, count(*) AS flows, count(*) FILTER (label = 1) AS attacks,
           list(DISTINCT coalesce(attack_cat, 'Normal')) AS categories
    FROM network_traffic
    GROUP BY ALL
)
SELECT dsport,
       proto,
       flows AS connection_count,
       attacks AS attack_count,
       CAST(100 * attacks // flows AS DOUBLE) AS attack_rate,
       array_to_string(list_sort(categories), ', ') AS attack_types
FROM ports
WHERE flows > 5
ORDER BY flows DESC, dsport NULLS LAST, proto NULLS LAST
LIMIT 20
