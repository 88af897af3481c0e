-- with: zone_hours
SELECT *, requests >= 20 AND 24 * requests > 5 * previous_requests AS is_spike
FROM (
    SELECT present.*, coalesce(sum(past.requests), 0)::BIGINT AS previous_requests
    FROM zone_hours AS present
    LEFT JOIN zone_hours AS past
        ON past.zone = present.zone AND epoch(present.hour) - epoch(past.hour) BETWEEN 1 AND 86400
    WHERE present.zone IS NOT NULL
    GROUP BY ALL
)
