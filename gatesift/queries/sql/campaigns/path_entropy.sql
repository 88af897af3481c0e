-- with: entropies
SELECT * FROM entropies
