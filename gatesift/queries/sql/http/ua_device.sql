-- with: requests, agents
SELECT uaDevice AS device, count(*) AS total
FROM requests JOIN agents ON agent IS NOT DISTINCT FROM userAgent
GROUP BY ALL
