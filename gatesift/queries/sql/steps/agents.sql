-- with: agent_rules
SELECT
    userAgent AS agent,
    coalesce(arg_min(label, precedence) FILTER (class = 'browser'), 'Unknown') AS uaBrowser,
    coalesce(arg_min(label, precedence) FILTER (class = 'os'), 'Unknown') AS uaOS,
    coalesce(arg_min(label, precedence) FILTER (class = 'device'), 'Unknown') AS uaDevice,
    log_rows
FROM (
    SELECT userAgent, count(*) AS log_rows
    FROM (SELECT userAgent FROM http_requests UNION ALL SELECT userAgent FROM firewall_events)
    GROUP BY ALL
)
LEFT JOIN agent_rules ON regexp_matches(lower(userAgent), pattern)
GROUP BY userAgent, log_rows
