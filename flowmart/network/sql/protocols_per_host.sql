SELECT dstip, string_agg(DISTINCT proto, ', ' ORDER BY proto) AS protocols FROM network_traffic GROUP BY ALL
