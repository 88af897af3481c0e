SELECT
    object_key,
    modified_at,
    split_part(object_key, '/', 1) AS log,
    CASE WHEN json_valid(body) THEN json_type(body) END AS layout,
    CASE layout
        WHEN 'ARRAY' THEN json_extract(body, '$[*]')::VARCHAR[]
        WHEN 'OBJECT' THEN [body]
        ELSE [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '\S')]
    END AS pieces,
    [piece FOR piece IN pieces IF json_valid(piece) AND regexp_matches(piece, '^\s*\{')] AS records
FROM raw_log_files
WHERE regexp_matches(object_key, '^(firewall|http|incident)/.*\.json$')
