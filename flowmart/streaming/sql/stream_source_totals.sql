SELECT srcip,
       count(*) AS total_connections,
       count(*) FILTER (label = 1) AS attack_connections,
       CAST(sum(sbytes) AS BIGINT) AS total_bytes_sent,
       min(stime) AS first_stime,
       max(stime) AS last_stime,
       array_to_string(list_sort(list(DISTINCT coalesce(attack_cat, 'Normal'))), ', ') AS attack_types
FROM network_traffic
GROUP BY ALL
