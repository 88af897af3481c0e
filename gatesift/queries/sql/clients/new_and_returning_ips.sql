-- with: firewall_matches
WITH visits AS (
    SELECT DISTINCT clientIP, timezone('UTC', datetime)::DATE AS day FROM firewall_matches WHERE datetime IS NOT NULL
)
SELECT
    day,
    count(*) AS unique_ips,
    count(*) FILTER (day = list_min(days)) AS new_ips,
    count(*) FILTER (day > list_min(days)) AS returning_ips,
    count(*) FILTER (list_contains(days, day - 1)) AS seen_day_before
FROM (SELECT day, list(day) OVER (PARTITION BY clientIP) AS days FROM visits)
GROUP BY day
