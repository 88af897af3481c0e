-- with: firewall_matches, countries, reputation, agents
SELECT firewall_matches.*, country_name, threat_score, matched_feeds, uaBrowser, uaOS, uaDevice
FROM firewall_matches
JOIN reputation USING (clientIP)
JOIN agents ON agent IS NOT DISTINCT FROM userAgent
LEFT JOIN countries ON iso_code = clientCountryName
