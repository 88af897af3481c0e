-- with: firewall_matches
SELECT clientASNDescription AS asn, count(*) AS total
FROM firewall_matches
WHERE asn IS NOT NULL
GROUP BY ALL
ORDER BY total DESC, asn
LIMIT 10
