-- with: requests
SELECT * EXCLUDE (hidden) REPLACE (hidden AS clientIP), hidden <> shared.clientIP AS masked
FROM (SELECT *, regexp_replace(clientIP, '([0-9]+[.][0-9]+)([.][0-9]+){2}', '\1.x.x') AS hidden FROM requests) AS shared
