-- with: incidents
SELECT DISTINCT ON (src_ip)
    attacker, threat_score, matched_feeds, useragent, country, region, city, asn_name, network_type
FROM incidents
ORDER BY timestamp DESC NULLS LAST, useragent, country, region, city, asn_name, network_type
