-- with: firewall_matches
SELECT clientRequestHTTPMethodName AS http_method_name, count(*) AS total
FROM firewall_matches
WHERE http_method_name <> ''
GROUP BY ALL
