SELECT service, proto, count(*) AS flows FROM network_traffic GROUP BY ALL
