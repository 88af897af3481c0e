-- with: requests
SELECT clientRequestPath AS path, count(*) AS total
FROM requests
WHERE path <> '/'
GROUP BY ALL
ORDER BY total DESC, path
LIMIT 10
