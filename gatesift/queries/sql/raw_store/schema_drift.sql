-- with: file_records
SELECT
    log,
    field,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(kind)
        ELSE 'number'
    END AS json_type,
    count(*) AS records,
    count(DISTINCT object_key) AS files,
    min(modified_at) AS first_written,
    max(modified_at) AS last_written
FROM (SELECT *, unnest(json_keys(record)) AS field, unnest(json_type(record, '$.*')) AS kind FROM file_records)
GROUP BY ALL
