-- with: universe
SELECT * FROM universe
