-- with: requests, spikes
SELECT DISTINCT ON (zone, hour, dimension) zone, hour, dimension, value, n AS requests, n / total AS share
FROM (
    SELECT *, count(*) AS n
    FROM (
        SELECT
            spikes.zone,
            hour,
            spikes.requests AS total,
            unnest(['ip', 'network', 'path', 'agent']) AS dimension,
            unnest([clientIP, clientASNDescription, clientRequestPath, userAgent]) AS value
        FROM spikes JOIN requests AS r ON r.zone = spikes.zone AND time_bucket(INTERVAL 1 HOUR, datetime) = hour
        WHERE is_spike
    )
    WHERE value IS NOT NULL
    GROUP BY ALL
)
ORDER BY n DESC, value
