WITH raw AS (
    SELECT 'http' AS log, log_file, datetime FROM http_requests
    UNION ALL SELECT 'firewall', log_file, datetime FROM firewall_events
),
files AS (SELECT DISTINCT log, timezone('UTC', try_strptime(right(log_file, 18), '%Y-%m-%d/%H.json')) AS hour FROM raw),
gaps AS (
    SELECT log, hour + INTERVAL 1 HOUR AS gap_start, lead(hour) OVER (PARTITION BY log ORDER BY hour) AS gap_end
    FROM files
    QUALIFY gap_end > gap_start
)
SELECT gaps.*, (epoch(gap_end) - epoch(gap_start))::BIGINT // 3600 AS hours, count(datetime) AS rows_elsewhere
FROM gaps LEFT JOIN raw ON raw.log = gaps.log AND datetime >= gap_start AND datetime < gap_end
GROUP BY ALL
