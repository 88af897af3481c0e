-- with: parsed_files
SELECT object_key, modified_at, log, unnest(records) AS record
FROM parsed_files
