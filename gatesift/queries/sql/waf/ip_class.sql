-- with: firewall_matches
SELECT clientIPClass AS ip_class, count(*) AS total
FROM firewall_matches
WHERE ip_class <> ''
GROUP BY ALL
