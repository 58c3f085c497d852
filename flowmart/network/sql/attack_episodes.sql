WITH attacks AS (
    SELECT srcip, dstip, stime, sbytes, coalesce(attack_cat, 'Normal') AS category,
           stime - lag(stime) OVER (PARTITION BY srcip ORDER BY stime) AS quiet
    FROM network_traffic
    WHERE label = 1 AND srcip IS NOT NULL AND stime IS NOT NULL
), numbered AS (
    SELECT *, CAST(1 + count(*) FILTER (quiet > 1800) OVER (PARTITION BY srcip ORDER BY stime) AS INTEGER) AS episode
    FROM attacks
)
SELECT srcip, episode, min(stime) AS first_stime, max(stime) AS last_stime, count(*) AS flows,
       count(DISTINCT dstip) AS targets,
       CAST(coalesce(sum(sbytes), 0) AS BIGINT) AS bytes_sent,
       array_to_string(list_sort(list(DISTINCT category)), ', ') AS attack_types
FROM numbered
GROUP BY ALL
