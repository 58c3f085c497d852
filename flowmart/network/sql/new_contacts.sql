WITH first_contacts AS (
    SELECT srcip, dstip, DATE '1970-01-01' + CAST(floor(min(stime) / 86400) AS INTEGER) AS day
    FROM network_traffic
    WHERE srcip IS NOT NULL AND dstip IS NOT NULL AND stime IS NOT NULL
    GROUP BY srcip, dstip
)
SELECT DISTINCT srcip, day,
       count(*) OVER (PARTITION BY srcip, day) AS new_destinations,
       rank() OVER (PARTITION BY srcip ORDER BY day) - 1 AS known_before
FROM first_contacts
QUALIFY known_before > 0
