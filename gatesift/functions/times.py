"""UTC date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_ALERT_TIME_PATTERN = r"^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d) \(UTC\)\z"
_ISO_INSTANT_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_BASIC_ISO_INSTANT_PATTERN = (
    r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d(\.\d+)?(Z|[+-]\d\d(\d\d)?))\z"
)
_HOURLY_FILE_PATTERN = r"(\d{4}-\d\d-\d\d/\d\d)\.json\z"


def period_index(time: Column | str, period_seconds: int) -> Column:
    """Return the number of complete periods of ``period_seconds`` between the Unix epoch and ``time``."""
    return F.floor(F.unix_seconds(time) / period_seconds)


def period_start(time: Column | str, period_seconds: int) -> Column:
    return F.timestamp_seconds(period_index(time, period_seconds) * period_seconds)


def add_seconds(time: Column | str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + seconds * MICROS_PER_SECOND)


def utc_date(time: Column | str) -> Column:
    return F.date_from_unix_date(period_index(time, DAY).cast("int"))


def utc_text(time: Column | str) -> Column:
    """Format ``time`` as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(time), epoch).cast("string")


def parse_alert_time(text: Column | str) -> Column:
    """Parse a timestamp like ``2025-03-02 03:04:05 (UTC)``. Return null for other formats or invalid dates."""
    return F.concat(
        F.regexp_extract(text, _ALERT_TIME_PATTERN, 1), F.lit("Z")
    ).try_cast("timestamp")


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp ending in ``Z`` or an offset. Without either it is ambiguous, so return null."""
    with_seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    extended_ts = F.coalesce(
        text.try_cast("timestamp"), with_seconds.try_cast("timestamp")
    )
    basic_ts = F.regexp_replace(
        text, _BASIC_ISO_INSTANT_PATTERN, "$1-$2-$3T$4:$5:$6"
    ).try_cast("timestamp")
    return F.when(text.rlike(_ISO_INSTANT_PATTERN), extended_ts).when(
        text.rlike(_BASIC_ISO_INSTANT_PATTERN), basic_ts
    )


def hourly_file_name(log_name: str, hour: Column | str) -> Column:
    """Build the relative path of an hourly log file, such as ``firewall/2025-03-02/05.json``."""
    return F.concat(
        F.lit(f"{log_name}/"),
        F.translate(utc_text(hour).substr(1, 13), " ", "/"),
        F.lit(".json"),
    )


def hour_of_file(name: Column | str) -> Column:
    """Parse the hour from a file name ending in ``yyyy-MM-dd/HH.json``. Return null for other formats."""
    date_and_hour = F.translate(
        F.regexp_extract(name, _HOURLY_FILE_PATTERN, 1), "/", "T"
    )
    return F.concat(date_and_hour, F.lit(":00:00Z")).try_cast("timestamp")


def format_duration(start: Column | str, end: Column | str) -> Column:
    """Format a duration in the largest applicable unit, such as ``59s`` or ``2d``.

    This counts unit boundaries crossed rather than elapsed time: 10:00:50 to 10:02:10 is ``2m``.
    """
    millis = F.unix_millis(end) - F.unix_millis(start)
    seconds, minutes, hours, days = (
        period_index(end, unit) - period_index(start, unit)
        for unit in (1, MINUTE, HOUR, DAY)
    )
    return (
        F.when(seconds < 1, F.concat(millis, F.lit("ms")))
        .when(seconds < 60, F.concat(seconds, F.lit("s")))
        .when(minutes < 60, F.concat(minutes, F.lit("m")))
        .when(hours < 24, F.concat(hours, F.lit("h")))
        .otherwise(F.concat(days, F.lit("d")))
    )
