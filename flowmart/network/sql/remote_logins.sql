SELECT srcip, dstip, service, stime, label FROM network_traffic WHERE service IN ('ssh', 'telnet', 'rdp', 'vnc')
