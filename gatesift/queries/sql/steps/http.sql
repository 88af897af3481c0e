-- with: requests, countries, reputation, agents
SELECT requests.*, country_name, threat_score, matched_feeds, uaBrowser, uaOS, uaDevice
FROM requests
JOIN reputation USING (clientIP)
JOIN agents ON agent IS NOT DISTINCT FROM userAgent
LEFT JOIN countries ON iso_code = clientCountryName
