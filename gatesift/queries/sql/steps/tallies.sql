-- with: http, firewall, incidents
SELECT
    table_name,
    timezone('UTC', time)::DATE AS event_date,
    threat_score,
    count(*) AS row_count,
    count(DISTINCT address) AS unique_ips,
    count(country) AS with_country,
    sum((device = 'Bot')::INT)::BIGINT AS bot_rows
FROM (
    SELECT 'http', datetime, threat_score, clientIP, country_name, uaDevice FROM http
    UNION ALL SELECT 'firewall', datetime, threat_score, clientIP, country_name, uaDevice FROM firewall
    UNION ALL SELECT 'incidents', timestamp, threat_score, src_ip, country, NULL FROM incidents
) AS curated (table_name, time, threat_score, address, country, device)
GROUP BY ALL
