-- with: requests
SELECT clientRequestHTTPMethodName AS http_method_name, count(*) AS total
FROM requests
WHERE http_method_name <> ''
GROUP BY ALL
