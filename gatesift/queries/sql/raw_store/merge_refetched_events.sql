-- with: firewall_matches, fetched, excluded
SELECT *, false AS inserted FROM firewall_matches
UNION ALL
SELECT *, true FROM (
    SELECT * EXCLUDE (response_id, position, slot_start)
    FROM fetched ANTI JOIN excluded ON clientIP = address
    WHERE clientIP IS NOT NULL
    EXCEPT SELECT * FROM firewall_matches
)
