-- with: requests, agents
SELECT
    agent AS user_agent,
    uaBrowser AS browser,
    uaOS AS operating_system,
    uaDevice AS device_type,
    array_to_string(
        list_where(['browser', 'os', 'device'], [class = 'Unknown' FOR class IN [uaBrowser, uaOS, uaDevice]]), ', '
    ) AS unknown_fields,
    count(*) AS requests,
    count(DISTINCT clientIP) AS unique_ips
FROM requests JOIN agents ON agent IS NOT DISTINCT FROM userAgent
WHERE 'Unknown' IN (uaBrowser, uaOS, uaDevice)
GROUP BY agent, uaBrowser, uaOS, uaDevice
