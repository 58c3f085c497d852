SELECT DATE '1970-01-01' + CAST(floor(stime / 86400) AS INTEGER) AS day, count(*) AS flows
FROM network_traffic
GROUP BY ALL
