-- with: excluded
SELECT
    *,
    if(removed > 0, 'scrubbed', 'clean') AS status,
    count(*) FILTER (removed > 0) OVER () AS total_files,
    sum(removed) OVER ()::BIGINT AS total_removed
FROM (
    SELECT log_file, count(*) AS events, count(address) AS removed
    FROM firewall_events LEFT JOIN excluded ON clientIP = address
    GROUP BY log_file
)
