-- with: requests, countries
SELECT country_name AS country, count(*) AS total
FROM requests JOIN countries ON iso_code = clientCountryName
WHERE country IS NOT NULL
GROUP BY ALL
ORDER BY total, country
LIMIT 10
