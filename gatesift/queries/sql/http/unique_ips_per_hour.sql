-- with: requests
SELECT hour, count(*) AS unique_ips
FROM (SELECT DISTINCT time_bucket(INTERVAL 1 HOUR, datetime, 'UTC') AS hour, clientIP FROM requests)
WHERE hour IS NOT NULL
GROUP BY ALL
