-- with: universe, address_numbers, feed_ranges
SELECT clientIP, count(DISTINCT (low, high)) AS blocks, max(prefix) AS longest_prefix
FROM universe
JOIN address_numbers AS a ON spelling = clientIP
JOIN feed_ranges AS r ON r.width = a.width AND number BETWEEN low AND high
WHERE feed = 'SpamhausDROP'
GROUP BY clientIP
