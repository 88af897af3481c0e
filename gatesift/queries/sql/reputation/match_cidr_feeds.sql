-- with: block_hits
SELECT * FROM block_hits
