SELECT DISTINCT attack.srcip AS attacker, attack.dstip AS victim,
                attack.stime AS attack_stime, reply.stime AS reply_stime
FROM network_traffic AS attack
JOIN network_traffic AS reply ON reply.srcip = attack.dstip AND reply.dstip = attack.srcip
WHERE attack.label = 1 AND attack.srcip <> attack.dstip
  AND reply.stime > attack.stime AND reply.stime - attack.stime <= 300
