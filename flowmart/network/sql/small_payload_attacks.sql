SELECT srcip, count(*) FILTER (label = 1 AND sbytes < 100) AS total_connections
FROM network_traffic
GROUP BY ALL
HAVING total_connections > 0
