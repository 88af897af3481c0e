-- with: universe
-- Every valid address in the logs or the feeds, with its width in bits and its value.
WITH spellings AS (
    SELECT clientIP AS spelling FROM universe
    UNION SELECT split_part(trim(entry, ' '), '/', 1) FROM feed_lines
),
dotted AS (
    SELECT
        spelling,
        regexp_extract(spelling, '(^|:)(((0|[1-9]\d{0,2})\.){3}(0|[1-9]\d{0,2}))$', 2) AS tail,
        [try_cast(octet AS BIGINT) FOR octet IN string_split(tail, '.')] AS o,
        CASE WHEN list_max(o) <= 255 THEN ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] END AS quad,
        CASE WHEN quad IS NULL THEN spelling
            ELSE left(spelling, length(spelling) - length(tail)) || to_hex(quad // 65536) || ':' || to_hex(quad % 65536)
        END AS colon_form
    FROM spellings
),
grouped AS (
    SELECT
        spelling,
        [if(side = '', [], string_split(side, ':')) FOR side IN string_split(colon_form, '::')] AS sides,
        CASE
            WHEN len(sides) = 1 THEN sides[1]
            WHEN len(sides) = 2 AND len(flatten(sides)) < 8
                THEN sides[1] || ['0' FOR _ IN range(8 - len(flatten(sides)))] || sides[2]
        END AS words
    FROM dotted
)
SELECT spelling, 32 AS width, quad::UHUGEINT AS number FROM dotted WHERE spelling = tail AND quad IS NOT NULL
UNION ALL
SELECT
    spelling,
    128,
    list_reduce([try_cast('0x' || word AS INT)::UHUGEINT FOR word IN words], lambda a, b: a * 65536::UHUGEINT + b)
FROM grouped
WHERE regexp_full_match(array_to_string(words, ':'), '([0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}')
