-- with: fetched
SELECT * FROM fetched
