-- with: sources, listings
WITH lists AS (
    SELECT source, sources.place, coalesce(list(clientIP) FILTER (clientIP IS NOT NULL), []) AS addresses
    FROM sources LEFT JOIN listings USING (source)
    GROUP BY ALL
)
SELECT
    a.source AS source_a,
    b.source AS source_b,
    len(a.addresses) AS listed_a,
    len(b.addresses) AS listed_b,
    len(list_intersect(a.addresses, b.addresses)) AS listed_both,
    listed_both / nullif(list_unique(a.addresses || b.addresses), 0) AS jaccard
FROM lists AS a JOIN lists AS b ON a.place < b.place
