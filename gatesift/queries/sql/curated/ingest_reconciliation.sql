-- with: excluded, requests, firewall_matches
WITH raw AS (
    SELECT
        log,
        timezone('UTC', datetime)::DATE AS event_date,
        count(*) AS raw_rows,
        count(*) FILTER (clientIP IS NULL) AS null_ip_rows,
        count(address) AS excluded_rows,
        count(*) FILTER (
            try_strptime(right(log_file, 18), '%Y-%m-%d/%H.json') > date_trunc('hour', timezone('UTC', datetime))
        ) AS late_rows
    FROM (SELECT 'http' AS log, * FROM http_requests UNION ALL BY NAME SELECT 'firewall' AS log, * FROM firewall_events)
    LEFT JOIN excluded ON address = clientIP
    GROUP BY ALL
),
kept AS (
    SELECT log, timezone('UTC', datetime)::DATE AS day, count(*) AS n
    FROM (SELECT 'http' AS log, datetime FROM requests UNION ALL SELECT 'firewall', datetime FROM firewall_matches)
    GROUP BY ALL
)
SELECT
    raw.* EXCLUDE (late_rows),
    raw_rows - null_ip_rows - excluded_rows - coalesce(n, 0) AS repeat_rows,
    coalesce(n, 0) AS kept_rows,
    late_rows
FROM raw LEFT JOIN kept ON kept.log = raw.log AND day IS NOT DISTINCT FROM event_date
