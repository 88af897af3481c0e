-- with: firewall_matches, agents
SELECT uaBrowser AS browser, count(*) AS total
FROM firewall_matches JOIN agents ON agent IS NOT DISTINCT FROM userAgent
GROUP BY ALL
