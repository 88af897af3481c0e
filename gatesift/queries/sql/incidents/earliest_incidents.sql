-- with: token_spans
SELECT * FROM token_spans ORDER BY first_seen, incident_type, last_seen LIMIT 10
