WITH contacts AS (
    SELECT dstip, srcip, sbytes, CAST(floor(stime / 30) AS BIGINT) - unnest([0, 1]) AS half_minute
    FROM network_traffic
    WHERE dstip IS NOT NULL AND stime IS NOT NULL
)
SELECT dstip,
       make_timestamp(half_minute * 30000000) AS window_start,
       count(*) AS flows,
       count(DISTINCT srcip) AS sources,
       CAST(coalesce(sum(sbytes), 0) AS BIGINT) AS bytes_sent
FROM contacts
GROUP BY ALL
HAVING count(*) >= 15
