-- with: firewall_matches
SELECT clientRequestPath AS path, count(*) AS total
FROM firewall_matches
WHERE path <> '/'
GROUP BY ALL
ORDER BY total DESC, path
LIMIT 10
