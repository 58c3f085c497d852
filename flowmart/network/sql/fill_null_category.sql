SELECT * REPLACE (coalesce(attack_cat, 'Normal') AS attack_cat) FROM network_traffic
