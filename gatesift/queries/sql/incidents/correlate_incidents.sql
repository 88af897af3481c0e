-- with: alerts, requests
SELECT timestamp, src_ip, token, activity.*
FROM alerts, LATERAL (
    SELECT
        count(*) AS requests,
        count(*) FILTER (clientRequestPath = '/robots.txt') > 0 AS fetched_robots,
        count(*) FILTER (clientRequestPath = '/bait/creds') > 0 AS fetched_bait,
        min(datetime) AS first_request,
        max(datetime) AS last_request
    FROM requests
    WHERE clientIP = src_ip
) AS activity
