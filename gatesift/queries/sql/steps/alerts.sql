-- with: excluded
SELECT
    CASE WHEN regexp_full_match(time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d \(UTC\)')
        THEN try_cast(time[:19] || 'Z' AS TIMESTAMPTZ)
    END AS timestamp,
    * EXCLUDE (time, additional_data),
    CASE WHEN json_valid(additional_data) THEN additional_data::JSON END AS details,
    from_json(json_extract(details, '$.additional_info.aws_key_log_data.eventName'), '["VARCHAR"]') AS aws_events,
    regexp_replace(src_ip, '([0-9]+[.][0-9]+)([.][0-9]+){2}', '\1.x.x') AS attacker
FROM incident_alerts ANTI JOIN excluded ON src_ip = address
WHERE src_ip IS NOT NULL
