-- with: firewall
SELECT * FROM firewall
