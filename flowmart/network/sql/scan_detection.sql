WITH tries AS (
    SELECT srcip, dstip, dsport, label, make_timestamp(CAST(floor(stime / 600) AS BIGINT) * 600000000) AS window_start
    FROM network_traffic
    WHERE srcip IS NOT NULL AND dstip IS NOT NULL AND dsport IS NOT NULL AND stime IS NOT NULL
), scans AS (
    SELECT 'ports' AS scan_type, srcip, dstip AS target, window_start,
           count(DISTINCT dsport) AS spread, count(*) AS flows, count(*) FILTER (label = 1) AS attacks
    FROM tries
    GROUP BY ALL
    UNION ALL
    SELECT 'hosts', srcip, dsport, window_start, count(DISTINCT dstip), count(*), count(*) FILTER (label = 1)
    FROM tries
    GROUP BY ALL
)
SELECT * FROM scans WHERE spread >= 10
