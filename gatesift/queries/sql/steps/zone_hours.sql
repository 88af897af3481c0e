-- with: requests
SELECT
    zone,
    time_bucket(INTERVAL 1 HOUR, datetime) AS hour,
    count(*) AS requests,
    count(DISTINCT clientIP) AS unique_ips
FROM requests
WHERE datetime IS NOT NULL
GROUP BY ALL
