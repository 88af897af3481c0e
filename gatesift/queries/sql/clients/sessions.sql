-- with: requests
WITH paused AS (
    SELECT *, epoch(datetime) - lag(epoch(datetime)) OVER (PARTITION BY clientIP ORDER BY datetime) >= 1800 AS pause
    FROM requests
    WHERE datetime IS NOT NULL
)
SELECT
    clientIP,
    min(datetime) AS session_start,
    max(datetime) AS session_end,
    count(*) AS requests,
    count(*) FILTER (edgeResponseStatus >= 400) AS error_requests,
    count(DISTINCT clientRequestPath) AS paths,
    first(clientRequestPath ORDER BY datetime, clientRequestPath NULLS LAST) AS entry_path
FROM (SELECT *, count(*) FILTER (pause) OVER (PARTITION BY clientIP ORDER BY datetime) AS pauses FROM paused)
GROUP BY clientIP, pauses
