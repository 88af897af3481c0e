-- with: token_spans
SELECT * FROM token_spans
