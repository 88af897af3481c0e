-- with: slots, responses
SELECT
    zoneId,
    slot_start,
    slot_start + INTERVAL 1 HOUR AS slot_end,
    zone,
    log_file,
    count(response_id) AS responses,
    CASE WHEN count(response_id) = 0 THEN 'missing' WHEN bool_or(failed) THEN 'failed' ELSE 'fetched' END AS status
FROM (
    SELECT zoneId, min(name) AS zone, unnest((SELECT list(slot_start) FROM slots)) AS slot_start
    FROM site_zones
    GROUP BY zoneId
)
JOIN slots USING (slot_start)
LEFT JOIN responses USING (zoneId, slot_start)
GROUP BY zoneId, slot_start, zone, log_file
