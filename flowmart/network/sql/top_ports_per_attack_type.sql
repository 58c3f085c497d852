WITH hits AS (
    SELECT coalesce(attack_cat, 'Normal') AS category, dsport, proto, count(*) AS attacks
    FROM network_traffic
    WHERE label = 1 AND dsport IS NOT NULL AND proto IS NOT NULL
    GROUP BY ALL
)
SELECT category AS attack_cat,
       CAST(row_number() OVER (PARTITION BY category ORDER BY attacks DESC, dsport, proto) AS INTEGER) AS position,
       dsport, proto, attacks,
       attacks / sum(attacks) OVER (PARTITION BY category) AS share
FROM hits
QUALIFY position <= 5
