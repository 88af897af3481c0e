"""Counts and alarms updated incrementally as logs arrive. Late rows update the event-time window they belong to."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesift.functions.requests import is_blocked
from gatesift.functions.text import fingerprint
from gatesift.functions.times import HOUR, period_start, utc_date
from gatesift.operators.cleaning import ExcludedAddresses
from gatesift.operators.reputation import DEFAULT_SOURCES, Feeds, ThreatSources
from gatesift.schemas import EVENT_FIELDS, REQUEST_FIELDS
from gatesift.streaming.job import StreamJob
from gatesift.streaming.state import KeyedTable, Ledger
from gatesift.workspace import materialize


class Monitor(StreamJob):
    """Base class for aggregations over deduplicated log rows, where each group falls within a single ``day``.

    Each micro-batch records its new rows in the ledger. Only the affected groups are then recomputed from the ledger
    and upserted, which prevents double counting.
    """

    keys: tuple[str, ...]
    ledger_columns: str
    table_columns: str

    def __init__(
        self, spark: SparkSession, folder: str, excluded: ExcludedAddresses
    ) -> None:
        super().__init__(spark, folder, excluded)
        self.ledger = Ledger(spark, f"{folder}/ledger", self.ledger_columns)
        self.table = KeyedTable(
            spark, f"{folder}/table", self.table_columns, self.keys, "day"
        )
        self.stores = [self.ledger, self.table]

    @abstractmethod
    def measures(self) -> list[Column]:
        """Return the aliased aggregate expressions to compute over each group's ledger rows."""

    def finish(self, aggregates: DataFrame) -> DataFrame:
        """Convert the aggregates of the affected groups into output table rows."""
        return aggregates

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.ledger.admit(batch)
        grouped = self.ledger.matching(batch, self.keys).groupBy(
            *dict.fromkeys([*self.keys, "day"])
        )
        self.table.upsert(self.finish(grouped.agg(*self.measures())), batch_id)

    def result(self) -> DataFrame:
        df = self.table.read()
        return df if "day" in self.keys else df.drop("day")

    def _timed(self, log_df: DataFrame) -> DataFrame:
        return self.excluded.outsiders(log_df.filter(F.col("datetime").isNotNull()))


class HourlyTraffic(Monitor):
    """Computes request counts and exact distinct IP counts per zone and hour."""

    keys = ("zone", "hour")
    ledger_columns = "zone string, hour timestamp, clientIP string, day date"
    table_columns = (
        "zone string, hour timestamp, requests long, unique_ips long, day date"
    )

    def prepare(self, requests: DataFrame) -> DataFrame:
        return self._timed(requests).select(
            "zone",
            period_start("datetime", HOUR).alias("hour"),
            "clientIP",
            utc_date("datetime").alias("day"),
            fingerprint(*REQUEST_FIELDS).alias("fingerprint"),
        )

    def measures(self) -> list[Column]:
        return [
            F.count("*").alias("requests"),
            F.count_distinct("clientIP").alias("unique_ips"),
        ]


class BlockBursts(Monitor):
    """Emits an alarm for each IP and sliding window with at least ``min_blocks`` firewall blocks."""

    keys = ("clientIP", "window_start", "window_end")
    ledger_columns = (
        "clientIP string, window_start timestamp, window_end timestamp, day date"
    )
    table_columns = "clientIP string, window_start timestamp, window_end timestamp, blocks long, day date"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        excluded: ExcludedAddresses,
        min_blocks: int = 20,
        window_duration: str = "10 minutes",
        slide_duration: str = "5 minutes",
    ) -> None:
        super().__init__(spark, folder, excluded)
        self.min_blocks = min_blocks
        self.windows = F.window("datetime", window_duration, slide_duration)

    def prepare(self, events: DataFrame) -> DataFrame:
        blocked_events = (
            self._timed(events).filter(is_blocked()).withColumn("window", self.windows)
        )
        return blocked_events.select(
            "clientIP",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            utc_date("window.start").alias("day"),
            fingerprint(*EVENT_FIELDS, "window").alias("fingerprint"),
        )

    def measures(self) -> list[Column]:
        return [F.count("*").alias("blocks")]

    def finish(self, aggregates: DataFrame) -> DataFrame:
        return aggregates.filter(F.col("blocks") >= self.min_blocks)


class FeedHits(Monitor):
    """Emits one row per day for each client IP listed in a threat feed.

    The ledger holds requests from all IPs, so an IP added to a feed midday also has its earlier requests counted.
    """

    keys = ("clientIP", "day")
    ledger_columns = "clientIP string, datetime timestamp, day date"
    table_columns = "clientIP string, day date, feed_count int, feeds string, requests long, first_seen timestamp"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        excluded: ExcludedAddresses,
        feed_lines: DataFrame,
        sources: ThreatSources = DEFAULT_SOURCES,
    ) -> None:
        super().__init__(spark, folder, excluded)
        self.feeds = Feeds.parse(feed_lines, sources).stored()

    def prepare(self, requests: DataFrame) -> DataFrame:
        return self._timed(requests).select(
            "clientIP",
            "datetime",
            utc_date("datetime").alias("day"),
            fingerprint(*REQUEST_FIELDS).alias("fingerprint"),
        )

    def measures(self) -> list[Column]:
        return [F.count("*").alias("requests"), F.min("datetime").alias("first_seen")]

    def finish(self, aggregates: DataFrame) -> DataFrame:
        daily_counts = materialize(aggregates, "days")
        addresses = daily_counts.select(
            "clientIP", F.lit(False).alias("is_incident")
        ).distinct()
        scores = (
            self.feeds.narrowed_to(addresses)
            .score(addresses)
            .toDF("clientIP", "feed_count", "feeds")
        )
        return daily_counts.join(scores.filter(F.col("feed_count") > 0), "clientIP")
