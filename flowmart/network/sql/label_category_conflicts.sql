WITH judged AS (
    SELECT srcip,
           coalesce(attack_cat, 'Normal') AS category,
           CASE WHEN label IS NULL THEN 'no_label'
                WHEN label NOT IN (0, 1) THEN 'bad_label'
                WHEN label = 1 AND category = 'Normal' THEN 'attack_without_type'
                WHEN label = 0 AND category <> 'Normal' THEN 'type_without_attack' END AS problem
    FROM network_traffic
)
SELECT problem, category AS attack_cat, count(*) AS flows, count(DISTINCT srcip) AS sources
FROM judged
WHERE problem IS NOT NULL
GROUP BY ALL
