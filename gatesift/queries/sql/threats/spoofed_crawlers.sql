-- with: http, agent_rules
SELECT
    uaBrowser AS claimed_bot,
    clientIP,
    count(*) FILTER (verifiedBotCategory = '') AS unverified_requests,
    count(*) FILTER (verifiedBotCategory <> '') AS verified_requests,
    count(DISTINCT clientRequestPath) FILTER (verifiedBotCategory = '') AS paths,
    threat_score
FROM http
WHERE uaBrowser IN (SELECT label FROM agent_rules WHERE class = 'browser' AND precedence <= 11)
GROUP BY ALL
HAVING unverified_requests > 0
