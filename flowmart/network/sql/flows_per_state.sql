SELECT state, count(*) AS flows FROM network_traffic GROUP BY ALL
