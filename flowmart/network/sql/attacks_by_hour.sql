WITH hours AS (
    SELECT CAST((CAST(floor(stime / 3600) AS BIGINT) % 24 + 24) % 24 AS INTEGER) AS hour_of_day,
           count(*) AS total_traffic,
           count(*) FILTER (label = 1) AS attacks
    FROM network_traffic
    GROUP BY ALL
)
SELECT *, CAST(100 * attacks // total_traffic AS DOUBLE) AS attack_rate_percentage
FROM hours
WHERE hour_of_day IS NOT NULL
ORDER BY total_traffic DESC, hour_of_day
