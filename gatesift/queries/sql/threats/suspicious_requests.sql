-- with: http
SELECT * FROM (
    SELECT
        left(timezone('UTC', datetime)::VARCHAR, 19),
        clientRequestPath,
        clientRequestQuery,
        threat_score,
        matched_feeds,
        country_name
    FROM http
    WHERE matched_feeds IS NOT NULL
) AS listed (datetime, path, query, threat_score, matched_feeds, country)
ORDER BY threat_score DESC, datetime, path, query, matched_feeds, country
LIMIT 10
