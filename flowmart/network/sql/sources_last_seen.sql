SELECT srcip, max(ltime) AS last_ltime, max(dur) AS longest_duration FROM network_traffic GROUP BY ALL
