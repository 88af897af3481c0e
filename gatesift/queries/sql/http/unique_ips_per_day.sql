-- with: requests
SELECT day, count(*) AS unique_ips
FROM (SELECT DISTINCT time_bucket(INTERVAL 1 DAY, datetime, 'UTC') AS day, clientIP FROM requests)
WHERE day IS NOT NULL
GROUP BY ALL
