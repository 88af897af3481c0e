-- with: alerts, time_units
SELECT
    CASE
        WHEN 'wireguard' IN kinds THEN 'Compromised Wireguard VPN Client Config'
        WHEN 'aws_keys' IN kinds THEN 'Compromised AWS API Key'
        ELSE 'UC'
    END AS incident_type,
    left(timezone('UTC', began)::VARCHAR, 19) AS first_seen,
    left(timezone('UTC', ended)::VARCHAR, 19) AS last_seen,
    (
        SELECT arg_min((epoch_ms(ended) // unit_ms - epoch_ms(began) // unit_ms) || suffix, unit_ms)
        FROM time_units
        WHERE epoch_ms(ended) // tested_ms - epoch_ms(began) // tested_ms < below
    ) AS active_duration
FROM (
    SELECT list(DISTINCT token_type) AS kinds, min(timestamp) AS began, max(timestamp) AS ended
    FROM alerts
    GROUP BY token
)
