-- with: incidents, time_units
SELECT
    left(timezone('UTC', began)::VARCHAR, 19) AS first_seen,
    left(timezone('UTC', ended)::VARCHAR, 19) AS last_seen,
    (
        SELECT arg_min((epoch_ms(ended) // unit_ms - epoch_ms(began) // unit_ms) || suffix, unit_ms)
        FROM time_units
        WHERE epoch_ms(ended) // tested_ms - epoch_ms(began) // tested_ms < below
    ) AS active_duration,
    country,
    city,
    asn_name
FROM (
    SELECT src_ip, country, city, asn_name, min(timestamp) AS began, max(timestamp) AS ended
    FROM incidents
    WHERE token = 'tok-aws'
    GROUP BY ALL
)
ORDER BY first_seen, last_seen, country, city, asn_name
LIMIT 10
