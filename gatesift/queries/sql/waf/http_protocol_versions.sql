-- with: firewall_matches
SELECT clientRequestHTTPProtocol AS http_protocol_version, count(*) AS total
FROM firewall_matches
WHERE http_protocol_version <> ''
GROUP BY ALL
