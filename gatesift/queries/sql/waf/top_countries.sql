-- with: firewall_matches, countries
SELECT country_name AS country, count(*) AS total
FROM firewall_matches JOIN countries ON iso_code = clientCountryName
WHERE country IS NOT NULL
GROUP BY ALL
ORDER BY total DESC, country
LIMIT 10
