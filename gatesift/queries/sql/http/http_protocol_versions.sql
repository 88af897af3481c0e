-- with: requests
SELECT clientRequestHTTPProtocol AS http_protocol_version, count(*) AS total
FROM requests
WHERE http_protocol_version <> ''
GROUP BY ALL
