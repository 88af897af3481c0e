-- with: firewall_matches
SELECT DISTINCT ON (clientIP) clientIP, datetime, rayName, action, source, zone, clientRequestPath, clientIPClass
FROM firewall_matches
ORDER BY datetime DESC NULLS LAST, rayName, action, source, zone, clientRequestPath, clientIPClass
