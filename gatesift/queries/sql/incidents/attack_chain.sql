-- with: alerts, requests, time_units
SELECT
    attacker,
    if(robots, '✓', '✗') AS via_robots_txt,
    if(bait, '✓', '✗') AS via_direct_path,
    left(timezone('UTC', began)::VARCHAR, 19) AS first_seen,
    left(timezone('UTC', ended)::VARCHAR, 19) AS last_seen,
    (
        SELECT arg_min((epoch_ms(ended) // unit_ms - epoch_ms(began) // unit_ms) || suffix, unit_ms)
        FROM time_units
        WHERE epoch_ms(ended) // tested_ms - epoch_ms(began) // tested_ms < below
    ) AS active_duration,
    attack_sequence
FROM (
    SELECT
        attacker,
        bool_or(src_ip IN (SELECT clientIP FROM requests WHERE clientRequestPath = '/robots.txt')) AS robots,
        bool_or(src_ip IN (SELECT clientIP FROM requests WHERE clientRequestPath = '/bait/creds')) AS bait,
        min(timestamp) AS began,
        max(timestamp) AS ended,
        array_agg(aws_events ORDER BY timestamp NULLS LAST, aws_events NULLS LAST) AS attack_sequence
    FROM alerts
    WHERE token = 'tok-aws'
    GROUP BY attacker
)
