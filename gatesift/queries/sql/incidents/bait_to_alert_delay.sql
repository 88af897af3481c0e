-- with: alerts, requests
SELECT DISTINCT ON (src_ip, token, timestamp)
    src_ip,
    token,
    timestamp,
    datetime AS bait_time,
    zone AS bait_zone,
    (epoch_us(timestamp) - epoch_us(datetime)) // 1000000 AS delay_seconds
FROM alerts LEFT JOIN requests ON clientIP = src_ip AND clientRequestPath = '/bait/creds' AND datetime <= timestamp
WHERE timestamp IS NOT NULL
ORDER BY datetime DESC, zone NULLS LAST
