WITH categorised AS (SELECT attack_cat FROM network_traffic WHERE attack_cat <> 'Normal')
SELECT attack_cat,
       count(*) AS frequency,
       ((20000 * count(*) // (SELECT count(*) FROM categorised) + 1) // 2) / 100 AS percentage
FROM categorised
GROUP BY attack_cat
ORDER BY frequency DESC, attack_cat
LIMIT 10
