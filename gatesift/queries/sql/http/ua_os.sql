-- with: requests, agents
SELECT uaOS AS os, count(*) AS total
FROM requests JOIN agents ON agent IS NOT DISTINCT FROM userAgent
GROUP BY ALL
