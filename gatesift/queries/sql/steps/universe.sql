-- with: requests, firewall_matches, alerts
SELECT clientIP, bool_or(log = 1) AS in_http, bool_or(log = 2) AS in_firewall, bool_or(log = 3) AS is_incident
FROM (
    SELECT clientIP, 1 AS log FROM requests
    UNION ALL SELECT clientIP, 2 FROM firewall_matches
    UNION ALL SELECT src_ip, 3 FROM alerts
)
GROUP BY clientIP
