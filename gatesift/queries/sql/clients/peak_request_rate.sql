-- with: requests
SELECT
    clientIP,
    max(ahead) AS peak_requests,
    first(datetime ORDER BY ahead DESC, datetime) AS peak_start,
    count(*) AS requests
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY clientIP ORDER BY epoch_us(datetime) RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
    ) AS ahead
    FROM requests
    WHERE datetime IS NOT NULL
)
GROUP BY clientIP
