-- with: random_visits
SELECT
    path AS request_path,
    entropy,
    len(addresses) AS unique_bot_count,
    nullif(array_to_string(list_sort(codes), ', '), '') AS response_codes,
    list_sort(list_distinct(
        [regexp_replace(address, '([0-9]+[.][0-9]+)([.][0-9]+){2}', '\1.x.x') FOR address IN addresses]
    )) AS attackers,
    nullif(list_sort(networks), []) AS as_name,
    left(timezone('UTC', began)::VARCHAR, 19) AS first_seen,
    left(timezone('UTC', ended)::VARCHAR, 19) AS last_seen
FROM (
    SELECT
        path,
        entropy,
        list_distinct(list(clientIP)) AS addresses,
        list_distinct(list(edgeResponseStatus)) AS codes,
        list_distinct(list(nullif(clientASNDescription, ''))) AS networks,
        min(datetime) AS began,
        max(datetime) AS ended
    FROM random_visits
    GROUP BY path, entropy
)
