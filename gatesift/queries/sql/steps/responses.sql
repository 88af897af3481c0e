SELECT
    response_id,
    zoneId,
    zone_name,
    slot_start,
    CASE WHEN json_valid(body) THEN body::JSON END AS document,
    json_type(document) IS DISTINCT FROM 'OBJECT'
        OR coalesce(json_extract(document, '/errors')::VARCHAR, 'null') NOT IN ('null', '[]', '{}', '""') AS failed
FROM api_responses JOIN (SELECT zoneId, min(name) AS zone_name FROM site_zones GROUP BY ALL) USING (zoneId)
