"""Traffic dashboard panels. All but those in ``FIREWALL_ONLY`` accept either the request log or the firewall log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatesift.functions.times import DAY, HOUR, period_start
from gatesift.operators.ranking import (
    WEIGHT_COL,
    bottom_values,
    sorted_value_counts,
    top_values,
)

# The provider's pseudo country code for Tor exit nodes.
TOR_CODE = "T1"

_DIMENSIONS = (
    *("country_name", "clientASNDescription", "uaOS", "uaDevice", "uaBrowser"),
    *(
        "clientRequestHTTPMethodName",
        "clientRequestHTTPProtocol",
        "action",
        "clientIPClass",
    ),
)


def top_countries(log: DataFrame, k: int = 10) -> DataFrame:
    return top_values(log, "country_name", "country", k)


def bottom_countries(log: DataFrame, k: int = 10) -> DataFrame:
    return bottom_values(log, "country_name", "country", k)


def top_asn(log: DataFrame, k: int = 10) -> DataFrame:
    return top_values(log, "clientASNDescription", "asn", k)


def bottom_asn(log: DataFrame, k: int = 10) -> DataFrame:
    return bottom_values(log, "clientASNDescription", "asn", k)


def ua_os(log: DataFrame) -> DataFrame:
    return sorted_value_counts(log, "uaOS", "os")


def ua_device(log: DataFrame) -> DataFrame:
    return sorted_value_counts(log, "uaDevice", "device")


def ua_browser(log: DataFrame) -> DataFrame:
    return sorted_value_counts(log, "uaBrowser", "browser")


def top_paths(log: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most requested paths, excluding the home page, which would always rank first."""
    return top_values(
        log.filter(F.col("clientRequestPath") != "/"), "clientRequestPath", "path", k
    )


def bottom_paths(log: DataFrame, k: int = 10) -> DataFrame:
    return bottom_values(log, "clientRequestPath", "path", k)


def top_paths_tor(log: DataFrame, k: int = 10) -> DataFrame:
    return top_values(
        log.filter(F.col("clientCountryName") == TOR_CODE),
        "clientRequestPath",
        "path",
        k,
    )


def http_methods(log: DataFrame) -> DataFrame:
    return sorted_value_counts(
        log, "clientRequestHTTPMethodName", "http_method_name", drop_empty=True
    )


def http_protocol_versions(log: DataFrame) -> DataFrame:
    return sorted_value_counts(
        log, "clientRequestHTTPProtocol", "http_protocol_version", drop_empty=True
    )


def unique_ips(log: DataFrame, period_col: str, period_seconds: int) -> DataFrame:
    """Return the exact distinct IP count for each UTC period with traffic.

    Spark shuffles by period and IP first, so a high-volume period is spread across tasks rather than causing skew.
    """
    timestamped = log.filter(F.col("datetime").isNotNull())
    by_period = timestamped.groupBy(
        period_start("datetime", period_seconds).alias(period_col)
    )
    return by_period.agg(F.count_distinct("clientIP").alias("unique_ips")).orderBy(
        period_col
    )


def unique_ips_per_day(log: DataFrame) -> DataFrame:
    return unique_ips(log, "day", DAY)


def unique_ips_per_hour(log: DataFrame) -> DataFrame:
    return unique_ips(log, "hour", HOUR)


def fw_actions(firewall: DataFrame) -> DataFrame:
    return sorted_value_counts(firewall, "action", "fw_action", drop_empty=True)


def ip_class(firewall: DataFrame) -> DataFrame:
    return sorted_value_counts(firewall, "clientIPClass", "ip_class", drop_empty=True)


def dimension_counts(log: DataFrame) -> DataFrame:
    """Count rows per value of each low-cardinality dimension. In each output row, the other dimensions are null."""
    columns = [name for name in _DIMENSIONS if name in log.columns]
    return log.groupingSets([[name] for name in columns], *columns).agg(
        F.count("*").alias(WEIGHT_COL)
    )


def path_counts(log: DataFrame) -> DataFrame:
    """Count rows per path, separating Tor from non-Tor traffic."""
    tor_country = F.when(F.col("clientCountryName") == TOR_CODE, TOR_CODE).alias(
        "clientCountryName"
    )
    return log.groupBy("clientRequestPath", tor_country).agg(
        F.count("*").alias(WEIGHT_COL)
    )


def hourly_addresses(log: DataFrame) -> DataFrame:
    return log.select(
        period_start("datetime", HOUR).alias("datetime"), "clientIP"
    ).distinct()


# Maps each pre-aggregation to the panels that return the same result from it as from the full log.
SUMMARIES = {
    dimension_counts: (
        *(
            top_countries,
            bottom_countries,
            top_asn,
            bottom_asn,
            ua_os,
            ua_device,
            ua_browser,
        ),
        *(http_methods, http_protocol_versions, fw_actions, ip_class),
    ),
    path_counts: (top_paths, bottom_paths, top_paths_tor),
    hourly_addresses: (unique_ips_per_day, unique_ips_per_hour),
}
FIREWALL_ONLY = (fw_actions, ip_class)
