"""Explicit schemas for input and output tables. Declaring them avoids schema inference and keeps types stable."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()


def _schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


# Requests have no ID, so these fields form a composite key. clientCountryName holds a country code, not a name.
REQUEST = _schema(
    zone=_TEXT,
    datetime=TimestampType(),
    clientIP=_TEXT,
    clientAsn=_TEXT,
    clientASNDescription=_TEXT,
    clientCountryName=_TEXT,
    clientRequestHTTPMethodName=_TEXT,
    clientRequestHTTPProtocol=_TEXT,
    clientRequestPath=_TEXT,
    clientRequestQuery=_TEXT,
    edgeResponseStatus=IntegerType(),
    userAgent=_TEXT,
    verifiedBotCategory=_TEXT,
)

# One request can match several firewall rules, so rayName alone does not identify an event.
EVENT = _schema(
    *REQUEST,
    action=_TEXT,
    source=_TEXT,
    rayName=_TEXT,
    clientIPClass=_TEXT,
    clientRefererHost=_TEXT
)

# An alert raised when a decoy credential is used. additional_data is a JSON string.
ALERT = _schema(
    time=_TEXT,
    src_ip=_TEXT,
    token=_TEXT,
    token_type=_TEXT,
    channel=_TEXT,
    memo=_TEXT,
    is_tor_relay=BooleanType(),
    alert_status=_TEXT,
    additional_data=_TEXT,
)

STORED_FILE = _schema(object_key=_TEXT, modified_at=TimestampType(), body=_TEXT)
FEED_LINE = _schema(feed=_TEXT, entry=_TEXT)

_ENRICHMENT = _schema(
    country_name=_TEXT,
    threat_score=IntegerType(),
    matched_feeds=_TEXT,
    uaBrowser=_TEXT,
    uaOS=_TEXT,
    uaDevice=_TEXT,
)
CURATED_REQUEST = _schema(*REQUEST, *_ENRICHMENT)
# Schemas of curated logs that keep undeclared fields in extra_json, excluding the columns derived from those fields.
STORED_LOGS = {
    log_type: _schema(
        *_schema(*fields, extra_json=_TEXT), *_ENRICHMENT, event_date=DateType()
    )
    for log_type, fields in (("http", REQUEST), ("firewall", EVENT))
}
LOADED_REQUESTS = _schema(*REQUEST, log_file=_TEXT, event_date=DateType())
HOURLY_STORE = _schema(*EVENT, log_file=_TEXT, store_date=_TEXT, store_hour=_TEXT)
REQUEST_STORE = _schema(
    *REQUEST, log_file=_TEXT, event_date=DateType(), zone_folder=_TEXT
)
EVENT_TABLE = _schema(*EVENT, merge_id=_TEXT, event_date=DateType())
MANIFEST = _schema(page=_TEXT, report=_TEXT, row_count=LongType())

REQUEST_FIELDS = tuple(REQUEST.names)
EVENT_FIELDS = tuple(EVENT.names)

INPUT_TABLES = {
    "http_requests": _schema(*REQUEST, log_file=_TEXT),
    "firewall_events": _schema(*EVENT, log_file=_TEXT),
    "incident_alerts": ALERT,
    "raw_log_files": STORED_FILE,
    "api_responses": _schema(
        response_id=LongType(), zoneId=_TEXT, slot_start=TimestampType(), body=_TEXT
    ),
    "feed_lines": FEED_LINE,
    "prior_feed_lines": FEED_LINE,
    "country_codes": _schema(Name=_TEXT, Code=_TEXT),
    "site_zones": _schema(zoneId=_TEXT, name=_TEXT),
    "exclusion_lists": _schema(ip_list=_TEXT),
}
