SELECT srcip, dstip, service, dur, sbytes, dbytes
FROM network_traffic
WHERE proto = 'tcp' AND service <> '-' AND sbytes >= 100000 AND sbytes > dbytes AND dur < 600
