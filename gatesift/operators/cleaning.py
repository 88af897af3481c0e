"""Filter out the operator's own addresses and deduplicate log records."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesift.functions.times import utc_date
from gatesift.operators.joins import broadcast_if_small, get_shuffle_partitions
from gatesift.schemas import EVENT_FIELDS, REQUEST_FIELDS

EXTRA_JSON = "extra_json"

_FILE_ORDER_COLUMNS = ("modified_at", "object_key")
# Several buckets per task balance task sizes. Each bucket becomes a file, so a minimum size avoids small files.
_BUCKETS_PER_TASK = 4
_MIN_BUCKET_ROWS = 100_000


class ExcludedAddresses:
    """The operator's own addresses, parsed from the comma-separated ``ip_list`` settings and trimmed of spaces.

    An empty entry is kept, and excludes rows whose address is an empty string. A list of up to ``inline_limit``
    entries is applied as a filter at the scan; a longer one is joined.
    """

    def __init__(self, settings: DataFrame, inline_limit: int = 2_000) -> None:
        entries = settings.select(F.explode(F.split("ip_list", ",")).alias("entry"))
        self._entries = entries.select(F.trim("entry").alias("_own_ip"))
        head = [address for (address,) in self._entries.take(inline_limit + 1)]
        self._inline = sorted(set(head)) if len(head) <= inline_limit else None

    def flag(self, df: DataFrame, ip_col: str = "clientIP") -> DataFrame:
        """Add ``is_excluded``, which is false for a null address."""
        address = F.col(ip_col)
        excluded_ip = F.col("_own_ip")
        if self._inline is not None:
            return df.withColumn(
                "is_excluded", address.isNotNull() & address.isin(self._inline)
            )
        joined = df.join(
            broadcast_if_small(self._entries.distinct()), address == excluded_ip, "left"
        )
        return joined.withColumn("is_excluded", excluded_ip.isNotNull()).drop("_own_ip")

    def drop(self, df: DataFrame, ip_col: str = "clientIP") -> DataFrame:
        """Drop rows with an excluded address. Rows with a null address are retained, as a raw store must keep them."""
        return self.flag(df, ip_col).filter(~F.col("is_excluded")).drop("is_excluded")

    def outsiders(self, df: DataFrame, ip_col: str = "clientIP") -> DataFrame:
        """Return the rows from external clients, whose address is neither null nor excluded."""
        return self.drop(df.filter(F.col(ip_col).isNotNull()), ip_col)


def aggregate_duplicates(
    df: DataFrame, fields: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return one row per distinct combination of ``fields``, with ``aggregates`` computed over its duplicates.

    Duplicates are partially aggregated before the shuffle. The fields are packed into one struct, which Spark copies
    and compares as a single block of bytes; on these wide rows that cuts the runtime by over a third.
    """
    record = F.struct(*fields).alias("_record")
    if not aggregates:
        return df.select(record).distinct().select("_record.*")
    grouped = df.groupBy(record).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return grouped.select("_record.*", *aggregates)


def deduplicate(
    df: DataFrame, fields: Sequence[str], partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate rows on ``fields``, treating nulls as equal.

    Undeclared fields in ``extra_json``, if present, are not part of the deduplication key; the values from the
    earliest file are kept. Input already partitioned by ``partition_cols`` keeps those columns and is not reshuffled.
    """
    record = F.struct(*fields).alias("_record")
    if EXTRA_JSON not in df.columns:
        return (
            df.select(*partition_cols, record)
            .distinct()
            .select("_record.*", *partition_cols)
        )
    earliest = F.min(
        F.struct(
            *(name for name in _FILE_ORDER_COLUMNS if name in df.columns), EXTRA_JSON
        )
    )
    # Spark uses sort-based aggregation for strings. A leading hash lets it sort by one number instead of many strings.
    grouped = df.groupBy(F.xxhash64(*fields), *partition_cols, record)
    return grouped.agg(earliest[EXTRA_JSON].alias(EXTRA_JSON)).select(
        "_record.*", EXTRA_JSON, *partition_cols
    )


def bucket_within_partition(
    partition_col: str,
    fields: Sequence[str],
    bucket_counts: dict[str | None, int],
    partition_type: str,
) -> Column:
    """Return the row's bucket number within its partition, by hashing ``fields``.

    ``bucket_counts`` is keyed by partition value, cast to ``partition_type``. Unlisted partitions get one bucket.
    """
    partition = F.col(partition_col)
    non_null_counts = {value: count for value, count in bucket_counts.items() if value}
    count_map = F.map_from_arrays(
        F.lit(list(non_null_counts)).cast(f"array<{partition_type}>"),
        F.lit(list(non_null_counts.values())),
    )
    num_buckets = F.when(partition.isNull(), bucket_counts.get(None, 1)).otherwise(
        F.coalesce(count_map[partition], F.lit(1))
    )
    return F.pmod(F.xxhash64(*fields), num_buckets)


def _checksum(fields: Sequence[str]) -> Column:
    """Compute a checksum by summing row hashes, so that duplicate rows do not cancel out.

    ``xxhash64`` skips nulls, so a null indicator for each field is hashed as well.
    """
    return F.sum(F.xxhash64(*fields, *map(F.isnull, fields)).cast("decimal(20)"))


class DailyVolume:
    """A log's row counts and checksums per UTC day, from one scan of its timestamps and ``checksum_fields``."""

    def __init__(
        self,
        df: DataFrame,
        rows_per_task: int = 2_000_000,
        checksum_fields: Sequence[str] = (),
    ) -> None:
        self._rows_per_task = rows_per_task
        skewed_second = F.when(F.col("rows") > rows_per_task, F.col("second"))
        daily_stats = (
            df.groupBy(
                utc_date("datetime").alias("day"), self._second().alias("second")
            )
            .agg(
                F.count("*").alias("rows"),
                (_checksum(checksum_fields) if checksum_fields else F.lit(0)).alias(
                    "checksum"
                ),
            )
            .groupBy(F.col("day").cast("string"))
            .agg(F.sum("rows"), F.sum("checksum"), F.collect_list(skewed_second))
            .collect()
        )
        self.rows = {day: row_count for day, row_count, _, _ in daily_stats}
        self.checksums = {
            day: f"{row_count}:{checksum}"
            for day, row_count, checksum, _ in daily_stats
        }
        self._floods = [second for *_, seconds in daily_stats for second in seconds]

    def deduplicate(self, df: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Deduplicate the profiled log, or a subset of it, with one shuffle that also partitions by ``event_date``.

        Each day is hashed into a number of buckets based on its size. Duplicates share a timestamp, so they can only
        skew a bucket when one second has more than ``rows_per_task`` rows. Only those seconds are deduplicated first.
        """
        if self._floods:
            is_skewed = self._second().isin(self._floods)
            df = df.filter(~is_skewed).unionByName(
                deduplicate(df.filter(is_skewed), fields), allowMissingColumns=True
            )
        balanced_size = sum(self.rows.values()) / (
            _BUCKETS_PER_TASK * get_shuffle_partitions(df)
        )
        bucket_size = min(self._rows_per_task, max(balanced_size, _MIN_BUCKET_ROWS))
        bucket_counts = {
            day: math.ceil(row_count / bucket_size)
            for day, row_count in self.rows.items()
            if row_count > bucket_size
        }
        bucket = bucket_within_partition("event_date", fields, bucket_counts, "date")
        bucketed = df.withColumn("event_date", utc_date("datetime")).withColumn(
            "_bucket", bucket
        )
        partition_cols = ("event_date", "_bucket")
        return deduplicate(
            bucketed.repartition(*partition_cols), fields, partition_cols
        ).drop("_bucket")

    @staticmethod
    def _second() -> Column:
        return F.coalesce(F.unix_seconds("datetime"), F.lit(-(2**63)))


def dedup_http(requests: DataFrame) -> DataFrame:
    return deduplicate(requests, REQUEST_FIELDS)


def dedup_firewall(events: DataFrame) -> DataFrame:
    return deduplicate(events, EVENT_FIELDS)
