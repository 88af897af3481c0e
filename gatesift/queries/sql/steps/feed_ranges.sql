-- with: address_numbers
-- The first and last address of every valid feed entry.
SELECT
    feed,
    entry,
    width,
    prefix,
    ~0::UHUGEINT >> (128 - width + prefix)::UHUGEINT AS host_bits,
    number & ~host_bits AS low,
    number | host_bits AS high
FROM (
    SELECT *, if(entry LIKE '%/%', try_cast(regexp_extract(entry, '^[^/]*/(\d{1,3})$', 1) AS INT), width) AS prefix
    FROM (SELECT DISTINCT feed, trim(entry, ' ') AS entry FROM feed_lines)
    JOIN address_numbers ON spelling = split_part(entry, '/', 1)
)
WHERE prefix <= width
