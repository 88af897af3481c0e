-- with: requests
WITH paths AS (
    SELECT clientRequestPath AS path, count(*) FILTER (edgeResponseStatus // 100 = 2) > 0 AS known
    FROM requests
    WHERE length(clientRequestPath) >= 2
    GROUP BY ALL
),
pairs AS (
    SELECT path, known, unnest(letters[:-2]) AS a, unnest(letters[2:]) AS b
    FROM (SELECT *, regexp_extract_all(path, '(?s).') AS letters FROM paths)
),
alphabet AS (SELECT a FROM pairs WHERE known UNION SELECT b FROM pairs WHERE known)
SELECT path, known, avg(-log2((together + 1) / (leads + (SELECT count(*) + 1 FROM alphabet)))) AS surprise
FROM pairs
JOIN (SELECT a, b, count(*) FILTER (known) AS together FROM pairs GROUP BY ALL) USING (a, b)
JOIN (SELECT a, count(*) FILTER (known) AS leads FROM pairs GROUP BY ALL) USING (a)
GROUP BY path, known
