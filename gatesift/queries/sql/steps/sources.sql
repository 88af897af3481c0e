-- The threat sources, in the order in which they are named.
SELECT source, place
FROM unnest(
    ['AbuseIPDB', 'BinaryDefense', 'Blocklist', 'CINSArmyList', 'EmergingThreats', 'SpamhausDROP', 'FirstParty']
) WITH ORDINALITY AS names (source, place)
