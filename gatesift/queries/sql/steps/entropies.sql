-- with: requests
SELECT
    clientRequestPath AS path,
    length(path)::INT AS path_length,
    list_entropy(regexp_extract_all(path, '(?s).')) AS entropy,
    count(*) AS requests
FROM requests
WHERE length(clientRequestPath) >= 6
GROUP BY clientRequestPath
