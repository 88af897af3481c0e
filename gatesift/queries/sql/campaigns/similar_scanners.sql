-- with: requests
WITH probes AS (
    SELECT *, count(*) OVER (PARTITION BY clientIP) AS size
    FROM (SELECT DISTINCT clientIP, clientRequestPath AS path FROM requests WHERE edgeResponseStatus >= 400)
    WHERE path IS NOT NULL
    QUALIFY size >= 10
)
SELECT
    a.clientIP AS ip_a,
    b.clientIP AS ip_b,
    count(*) AS shared_paths,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM probes AS a JOIN probes AS b ON a.path = b.path AND a.clientIP < b.clientIP
GROUP BY a.clientIP, b.clientIP, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
