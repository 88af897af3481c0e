-- with: requests
SELECT clientRequestPath AS path, count(*) AS total
FROM requests
WHERE clientCountryName = 'T1' AND path IS NOT NULL
GROUP BY ALL
ORDER BY total DESC, path
LIMIT 10
