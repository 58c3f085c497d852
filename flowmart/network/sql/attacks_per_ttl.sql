SELECT sttl, count(*) AS flows, count(*) FILTER (label = 1) AS attacks FROM network_traffic GROUP BY ALL
