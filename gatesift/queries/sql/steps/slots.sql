-- The finished hours of the two weeks before 2025-03-29 05:30 UTC.
SELECT slot_start, strftime(timezone('UTC', slot_start), 'firewall/%Y-%m-%d/%H.json') AS log_file
FROM range(TIMESTAMPTZ '2025-03-15 00:00:00Z', TIMESTAMPTZ '2025-03-29 05:00:00Z', INTERVAL 1 HOUR)
    AS hours (slot_start)
