-- with: alerts, requests
SELECT
    token,
    attacker,
    row_number() OVER (PARTITION BY token, attacker ORDER BY timestamp, aws_events, repeats) AS step,
    timestamp,
    aws_events,
    repeats
FROM (SELECT *, greatest((SELECT count(*) FROM requests WHERE clientIP = src_ip), 1) AS repeats FROM alerts)
WHERE token IS NOT NULL
