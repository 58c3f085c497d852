SELECT dstip, count(DISTINCT dsport) AS ports FROM network_traffic GROUP BY ALL
