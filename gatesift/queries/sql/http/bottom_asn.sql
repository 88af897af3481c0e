-- with: requests
SELECT clientASNDescription AS asn, count(*) AS total
FROM requests
WHERE asn IS NOT NULL
GROUP BY ALL
ORDER BY total, asn
LIMIT 10
