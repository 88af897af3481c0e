-- with: excluded
SELECT DISTINCT * EXCLUDE (log_file)
FROM firewall_events ANTI JOIN excluded ON clientIP = address
WHERE clientIP IS NOT NULL
