-- with: incidents
SELECT * EXCLUDE (attacker) FROM incidents
