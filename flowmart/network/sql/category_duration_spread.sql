SELECT coalesce(attack_cat, 'Normal') AS attack_cat, stddev_samp(dur) AS stdev_duration
FROM network_traffic
GROUP BY ALL
