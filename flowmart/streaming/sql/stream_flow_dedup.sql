SELECT DISTINCT * FROM network_traffic
