WITH dated AS (
    SELECT DATE '1970-01-01' + CAST(floor(stime / 86400) AS INTEGER) AS day, srcip, label
    FROM network_traffic
    WHERE stime >= -62135596800 AND stime < 253402300800
), lists AS (
    SELECT today.day, earlier.srcip, true AS listed
    FROM (SELECT DISTINCT day FROM dated) AS today
    JOIN dated AS earlier ON earlier.day < today.day AND earlier.label = 1 AND earlier.srcip IS NOT NULL
    GROUP BY today.day, earlier.srcip
    QUALIFY row_number() OVER (PARTITION BY today.day ORDER BY count(*) DESC, earlier.srcip) <= 20
)
SELECT day, CAST((SELECT count(*) FROM lists AS own WHERE own.day = dated.day) AS INTEGER) AS listed_sources,
       count(*) AS flows, count(*) FILTER (label = 1) AS attacks,
       count(*) FILTER (listed AND label = 1) AS blocked_attacks,
       count(*) FILTER (listed AND label = 0) AS blocked_normal
FROM dated LEFT JOIN lists USING (day, srcip)
GROUP BY dated.day
