-- A span is shown in the first unit for which it crosses fewer than `below` boundaries of length `tested_ms`.
SELECT * FROM (VALUES
    ('ms', 1, 1000, 1),
    ('s', 1000, 1000, 60),
    ('m', 60000, 60000, 60),
    ('h', 3600000, 3600000, 24),
    ('d', 86400000, 86400000, 1000000000)
) AS units (suffix, unit_ms, tested_ms, below)
