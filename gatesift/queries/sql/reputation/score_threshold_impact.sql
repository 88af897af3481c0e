-- with: http
SELECT
    zone,
    min_score,
    count(DISTINCT clientIP) FILTER (threat_score >= min_score) AS blocked_ips,
    count(*) FILTER (threat_score >= min_score AND edgeResponseStatus >= 400) AS stopped_probes,
    stopped_probes / nullif(count(*) FILTER (edgeResponseStatus >= 400), 0) AS probe_share,
    count(*) FILTER (threat_score >= min_score AND edgeResponseStatus // 100 = 2) AS lost_requests,
    lost_requests / nullif(count(*) FILTER (edgeResponseStatus // 100 = 2), 0) AS served_share
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS min_score FROM http)
GROUP BY zone, min_score
