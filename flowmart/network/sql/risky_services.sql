WITH services AS (
    SELECT service, count(*) AS flows, count(*) FILTER (label = 1) AS attacks,
           list(DISTINCT coalesce(attack_cat, 'Normal')) AS categories
    FROM network_traffic
    GROUP BY ALL
)
SELECT service,
       flows AS usage_count,
       attacks AS attack_count,
       CAST(100 * attacks // flows AS DOUBLE) AS vulnerability_rate,
       array_to_string(list_sort(categories), ', ') AS common_attacks
FROM services
WHERE service <> '-' AND flows > 50
ORDER BY vulnerability_rate DESC, service
LIMIT 20
