-- with: file_records
SELECT
    log,
    record,
    object_key,
    record ->> 'zone' AS zone,
    CASE WHEN regexp_matches(record ->> 'datetime', 'T.*(Z|[+-]\d\d(:?\d\d)?)$')
        THEN try_cast(record ->> 'datetime' AS TIMESTAMPTZ)
    END AS datetime,
    record ->> 'clientIP' AS clientIP,
    record ->> 'clientAsn' AS clientAsn,
    record ->> 'clientASNDescription' AS clientASNDescription,
    record ->> 'clientCountryName' AS clientCountryName,
    record ->> 'clientRequestHTTPMethodName' AS clientRequestHTTPMethodName,
    record ->> 'clientRequestHTTPProtocol' AS clientRequestHTTPProtocol,
    record ->> 'clientRequestPath' AS clientRequestPath,
    record ->> 'clientRequestQuery' AS clientRequestQuery,
    try_cast(regexp_extract(record ->> 'edgeResponseStatus', '^-?\d+$') AS INT) AS edgeResponseStatus,
    record ->> 'userAgent' AS userAgent,
    record ->> 'verifiedBotCategory' AS verifiedBotCategory,
    record ->> 'action' AS action,
    record ->> 'source' AS source,
    record ->> 'rayName' AS rayName,
    record ->> 'clientIPClass' AS clientIPClass,
    record ->> 'clientRefererHost' AS clientRefererHost
FROM file_records
