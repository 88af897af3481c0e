-- with: universe, block_hits, sources
SELECT clientIP, source, place
FROM universe JOIN feed_lines ON nullif(trim(entry, ' '), '') = clientIP JOIN sources ON feed = source AND place <= 5
UNION SELECT clientIP, source, place FROM block_hits JOIN sources ON place = 6
UNION SELECT clientIP, source, place FROM universe JOIN sources ON is_incident AND place = 7
