-- with: reputation
SELECT * FROM reputation
