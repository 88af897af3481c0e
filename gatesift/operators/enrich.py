"""Log enrichment operators. None adds rows, and only ``flag_unknown_agents`` and ``tag_zone`` drop any."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesift.functions.addresses import mask_address, mask_ipv6_address
from gatesift.functions.agents import (
    BROWSER_RULES,
    DEVICE_RULES,
    OS_RULES,
    UNKNOWN,
    Rules,
    classify_user_agent,
)
from gatesift.functions.documents import parse_document, text_at
from gatesift.functions.evaluation import evaluate_once
from gatesift.functions.times import parse_alert_time
from gatesift.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    adaptive_skew_join,
)
from gatesift.session import allow_duplicate_json_keys
from gatesift.workspace import materialize

AGENT_CLASS_COLUMNS = {"uaBrowser": "browser", "uaOS": "os", "uaDevice": "device"}

# JSON path of each flattened incident column within an alert's additional_data.
ALERT_DETAIL_PATHS = {
    "country_code": "$.geo_info.country",
    "city": "$.geo_info.city",
    "region": "$.geo_info.region",
    "timezone": "$.geo_info.timezone",
    "hostname": "$.geo_info.hostname",
    "asn": "$.geo_info.asn.asn",
    "asn_name": "$.geo_info.asn.name",
    "network_type": "$.geo_info.asn.type",
    "domain": "$.geo_info.asn.domain",
    "useragent": "$.useragent",
    "referer": "$.request_headers.Referer",
}
AWS_EVENT_NAME_PATH = "$.additional_info.aws_key_log_data.eventName"


def build_country_dimension(country_codes: DataFrame) -> DataFrame:
    """Return one ``country_name`` per trimmed ``iso_code``, taking the name that sorts first if there are several."""
    grouped = country_codes.groupBy(F.trim("Code").alias("iso_code"))
    return broadcast_if_small(
        grouped.agg(F.min(F.trim("Name")).alias("country_name")), bound=country_codes
    )


def with_country(
    df: DataFrame, countries: DataFrame, code_col: str = "clientCountryName"
) -> DataFrame:
    """Add ``country_name`` from the output of ``build_country_dimension``; null for an unknown code."""
    return df.join(countries, F.col(code_col) == F.col("iso_code"), "left").drop(
        "iso_code"
    )


def build_zone_dimension(site_zones: DataFrame) -> DataFrame:
    """Return one ``zone`` name per ``zoneId``.

    The list is maintained manually, so an ID may have several names; the one that sorts first is used.
    """
    return site_zones.groupBy("zoneId").agg(F.min("name").alias("zone"))


def tag_zone(df: DataFrame, site_zones: DataFrame) -> DataFrame:
    """Set ``zone`` to the name of the row's ``zoneId``. Rows from unmonitored zones are dropped."""
    return df.drop("zone").join(
        broadcast_if_small(build_zone_dimension(site_zones), bound=site_zones), "zoneId"
    )


def with_agent_classes(
    df: DataFrame,
    browsers: Rules = BROWSER_RULES,
    operating_systems: Rules = OS_RULES,
    devices: Rules = DEVICE_RULES,
) -> DataFrame:
    """Add ``uaBrowser``, ``uaOS`` and ``uaDevice`` for the row's ``userAgent``, ignoring case."""
    user_agent = F.col("_agent")
    class_cols = {
        "uaBrowser": classify_user_agent(user_agent, browsers),
        "uaOS": classify_user_agent(user_agent, operating_systems),
        "uaDevice": classify_user_agent(user_agent, devices, otherwise="Desktop"),
    }
    return (
        df.withColumn("_agent", evaluate_once(F.lower("userAgent")))
        .withColumns(class_cols)
        .drop("_agent")
    )


def look_up_agent_classes(df: DataFrame, source: DataFrame) -> DataFrame:
    """Add the ``with_agent_classes`` columns to rows derived from ``source``, classifying each user agent only once.

    ``df`` is never shuffled: if there are too many distinct user agents to broadcast, it is classified row by row.
    """
    agent_lookup = materialize(
        with_agent_classes(source.select("userAgent").distinct()), "agents"
    )
    if not fits_broadcast(agent_lookup):
        return with_agent_classes(df)
    return adaptive_skew_join(df, F.broadcast(agent_lookup), ["userAgent"], "left")


def has_unknown_class() -> Column:
    return reduce(or_, (F.col(column) == UNKNOWN for column in AGENT_CLASS_COLUMNS))


def flag_unknown_agents(classified: DataFrame) -> DataFrame:
    """Keep the rows with an ``Unknown`` user agent class, and list those classes in ``unknown_fields``."""
    unknown_fields = (
        F.when(F.col(column) == UNKNOWN, name)
        for column, name in AGENT_CLASS_COLUMNS.items()
    )
    return classified.filter(has_unknown_class()).withColumn(
        "unknown_fields", F.concat_ws(", ", *unknown_fields)
    )


def flatten_incidents(alerts: DataFrame) -> DataFrame:
    """Parse each alert's timestamp and flatten its nested details into columns. Unparseable values become null."""
    allow_duplicate_json_keys(alerts.sparkSession)
    details = F.col("_details")
    return alerts.withColumn(
        "_details", parse_document(F.col("additional_data"))
    ).select(
        parse_alert_time("time").alias("timestamp"),
        "src_ip",
        "token",
        "token_type",
        "channel",
        "memo",
        "is_tor_relay",
        "alert_status",
        *(
            text_at(details, path).alias(name)
            for name, path in ALERT_DETAIL_PATHS.items()
        ),
        F.try_variant_get(details, AWS_EVENT_NAME_PATH, "array<string>").alias(
            "aws_events"
        ),
    )


def locate_incidents(incidents: DataFrame, countries: DataFrame) -> DataFrame:
    """Replace the ``country_code`` of flattened alerts with the ``country`` name."""
    output_cols = [
        F.col("country_name").alias("country") if name == "country_code" else name
        for name in incidents.columns
    ]
    return with_country(incidents, countries, "country_code").select(*output_cols)


def mask_ips(
    df: DataFrame, ip_col: str = "clientIP", mask_ipv6: bool = False
) -> DataFrame:
    """Mask the addresses in ``ip_col`` and add a ``masked`` flag indicating whether the value changed.

    IPv6 addresses are left unmasked unless ``mask_ipv6`` is set.
    """
    address = F.col(ip_col)
    masked_address = mask_address(mask_ipv6_address(address) if mask_ipv6 else address)
    return df.withColumns(
        {ip_col: masked_address, "masked": ~masked_address.eqNullSafe(address)}
    )
