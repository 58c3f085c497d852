SELECT state,
       CAST(printf('%.14e', avg(dur)) AS DECIMAL(38, 6)) AS mean_duration,
       -- printf rounds a half to even, so it is nudged away from zero first.
       CAST(printf('%.5e', max(dur) * (1 + 1e-12)) AS DECIMAL(38, 6)) AS longest_duration
FROM network_traffic
GROUP BY ALL
