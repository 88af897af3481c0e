-- with: http
SELECT
    CASE grouping(country_name, clientASNDescription)
        WHEN 0 THEN 'network' WHEN 1 THEN 'country' ELSE 'total'
    END AS level,
    country_name AS country,
    clientASNDescription AS asn,
    count(*) AS requests,
    count(DISTINCT clientIP) AS unique_ips,
    count(*) FILTER (threat_score > 0) AS flagged_requests,
    count(DISTINCT clientIP) FILTER (threat_score > 0) AS flagged_ips,
    max(threat_score) AS max_score
FROM http
GROUP BY ROLLUP (country_name, clientASNDescription)
HAVING count(*) > 0
