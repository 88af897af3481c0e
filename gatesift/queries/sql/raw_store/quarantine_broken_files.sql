-- with: parsed_files, typed_records
WITH bad AS (
    SELECT object_key, count(*) AS n
    FROM (SELECT *, record ->> 'time' AS time FROM typed_records)
    WHERE CASE
        WHEN log = 'incident' THEN time IS NOT NULL
            AND time IS DISTINCT FROM try_cast(time[:19] AS TIMESTAMP)::VARCHAR || ' (UTC)'
        ELSE (record ->> 'datetime') IS NOT NULL AND datetime IS NULL
            OR (record ->> 'edgeResponseStatus') IS NOT NULL AND edgeResponseStatus IS NULL
    END
    GROUP BY ALL
)
SELECT
    object_key,
    CASE
        WHEN layout IN ('ARRAY', 'OBJECT') OR files.records = pieces THEN 'ok'
        WHEN files.records = [] THEN 'broken'
        ELSE 'partial'
    END AS status,
    len(files.records) AS records,
    coalesce(n, 0) AS bad_records
FROM parsed_files AS files LEFT JOIN bad USING (object_key)
