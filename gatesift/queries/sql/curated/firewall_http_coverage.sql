-- with: requests, firewall_matches
WITH logged AS (SELECT zone, datetime, requests AS request FROM requests),
matched AS (
    SELECT
        zone,
        datetime,
        action,
        struct_pack(*COLUMNS(* EXCLUDE (action, source, rayName, clientIPClass, clientRefererHost))) AS request
    FROM firewall_matches
)
SELECT
    zone,
    timezone('UTC', datetime)::DATE AS event_date,
    count(has_event) AS requests,
    count(*) FILTER (has_event) AS matched_requests,
    count(*) FILTER (has_block) AS blocked_requests,
    count(has_request) AS events,
    count(*) FILTER (NOT has_request) AS unmatched_events
FROM (
    SELECT
        zone,
        datetime,
        to_json(request) IN (SELECT to_json(request) FROM matched) AS has_event,
        to_json(request) IN (SELECT to_json(request) FROM matched WHERE action = 'block') AS has_block
    FROM logged
    UNION ALL BY NAME
    SELECT zone, datetime, to_json(request) IN (SELECT to_json(request) FROM logged) AS has_request FROM matched
)
GROUP BY ALL
