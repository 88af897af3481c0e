-- with: requests
SELECT clientRequestPath AS path, count(*) AS total
FROM requests
WHERE path IS NOT NULL
GROUP BY ALL
ORDER BY total, path
LIMIT 10
