-- with: http
SELECT
    clientIP,
    threat_score,
    matched_feeds,
    count(*) AS requests,
    count(*) FILTER (served) AS served_requests,
    count(DISTINCT clientRequestPath) FILTER (served) AS served_paths,
    max(datetime) FILTER (served) AS last_served
FROM (SELECT *, edgeResponseStatus // 100 = 2 AS served FROM http WHERE threat_score > 0)
ANTI JOIN (SELECT clientIP FROM firewall_events WHERE action = 'block') USING (clientIP)
GROUP BY ALL
HAVING served_requests > 0
