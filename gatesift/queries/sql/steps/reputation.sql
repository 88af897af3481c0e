-- with: universe, listings
SELECT clientIP, count(source)::INT AS threat_score, string_agg(source, ' | ' ORDER BY place) AS matched_feeds
FROM universe LEFT JOIN listings USING (clientIP)
GROUP BY clientIP
