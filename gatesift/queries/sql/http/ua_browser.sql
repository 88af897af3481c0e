-- with: requests, agents
SELECT uaBrowser AS browser, count(*) AS total
FROM requests JOIN agents ON agent IS NOT DISTINCT FROM userAgent
GROUP BY ALL
