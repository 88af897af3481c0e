-- with: slots
SELECT
    zone,
    slot_start,
    row_number() OVER (slot ORDER BY datetime DESC, rayName, action, clientIP)::INT AS position,
    datetime,
    rayName,
    action,
    clientIP,
    count(*) OVER slot AS slot_events
FROM (SELECT DISTINCT * EXCLUDE (log_file) FROM firewall_events WHERE zone IN (SELECT name FROM site_zones))
JOIN slots ON datetime BETWEEN slot_start AND slot_start + INTERVAL 1 HOUR
WINDOW slot AS (PARTITION BY zone, slot_start)
QUALIFY position <= 10000
