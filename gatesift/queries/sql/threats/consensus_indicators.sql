-- with: http
SELECT * FROM (
    SELECT threat_score, matched_feeds, count(*) AS hits, country_name AS country
    FROM http
    WHERE matched_feeds IS NOT NULL
    GROUP BY threat_score, matched_feeds, country_name
)
QUALIFY row_number() OVER (ORDER BY threat_score DESC, hits DESC, matched_feeds, country) <= 10
