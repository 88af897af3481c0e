-- with: slots, responses, fetched, excluded
SELECT
    *,
    fetched_events > 0 AS will_write,
    count(*) FILTER (fetched_events > 0) OVER () AS total_files,
    sum(fetched_events) OVER ()::BIGINT AS total_events
FROM (
    SELECT
        *,
        (SELECT count(*) FROM firewall_events WHERE log_file = slots.log_file) AS stored_events,
        (
            SELECT count(*) FROM fetched ANTI JOIN excluded ON clientIP = address WHERE slot_start = slots.slot_start
        ) AS fetched_events,
        (SELECT count(*) FROM responses WHERE failed AND slot_start = slots.slot_start) AS failed_responses
    FROM slots
)
