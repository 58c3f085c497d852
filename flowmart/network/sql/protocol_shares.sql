SELECT proto, count(*) AS flows,
       ((20000 * count(*) // (SELECT count(*) FROM network_traffic) + 1) // 2) / 100 AS percentage
FROM network_traffic
GROUP BY proto
