-- with: firewall_matches, agents
SELECT uaOS AS os, count(*) AS total
FROM firewall_matches JOIN agents ON agent IS NOT DISTINCT FROM userAgent
GROUP BY ALL
