-- with: firewall_matches
SELECT action AS fw_action, count(*) AS total
FROM firewall_matches
WHERE fw_action <> ''
GROUP BY ALL
