SELECT * FROM network_traffic
