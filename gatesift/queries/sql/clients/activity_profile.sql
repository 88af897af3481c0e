-- with: requests, time_units
SELECT
    * EXCLUDE (codes, networks, began, ended),
    nullif(array_to_string(list_sort(codes), ', '), '') AS response_codes,
    nullif(list_sort(networks), []) AS as_names,
    began AS first_seen,
    ended AS last_seen,
    (
        SELECT arg_min((epoch_ms(ended) // unit_ms - epoch_ms(began) // unit_ms) || suffix, unit_ms)
        FROM time_units
        WHERE epoch_ms(ended) // tested_ms - epoch_ms(began) // tested_ms < below
    ) AS active_duration
FROM (
    SELECT
        clientIP,
        count(*) AS requests,
        count(DISTINCT zone) AS zones,
        count(DISTINCT clientRequestPath) AS paths,
        list_distinct(list(edgeResponseStatus)) AS codes,
        list_distinct(list(nullif(clientASNDescription, ''))) AS networks,
        min(datetime) AS began,
        max(datetime) AS ended
    FROM requests
    GROUP BY clientIP
)
