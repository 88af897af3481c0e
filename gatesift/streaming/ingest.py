"""Hourly incremental ingestion of logs delivered as tables. Only new rows are added to the curated logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatesift.functions.text import fingerprint
from gatesift.functions.times import HOUR, add_seconds, utc_date
from gatesift.operators.cleaning import ExcludedAddresses
from gatesift.operators.enrich import (
    AGENT_CLASS_COLUMNS,
    with_agent_classes,
    with_country,
)
from gatesift.operators.joins import adaptive_skew_join
from gatesift.operators.reputation import ip_universe, score_addresses, with_reputation
from gatesift.plans.curation import Curation
from gatesift.schemas import CURATED_REQUEST, REQUEST, REQUEST_FIELDS
from gatesift.sources.stores import ParquetTable
from gatesift.streaming.job import StreamJob
from gatesift.streaming.state import Ledger, matching
from gatesift.workspace import materialize


def with_dedup_keys(log_df: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Add the ``fingerprint`` deduplication key and ``event_date``, which is the same for all duplicates of a row."""
    return log_df.withColumns(
        {"fingerprint": fingerprint(*fields), "event_date": utc_date("datetime")}
    )


def _unscored_schema_ddl(schema: StructType) -> str:
    return ", ".join(
        [
            schema.toDDL(),
            *(f"{name} string" for name in ("country_name", *AGENT_CLASS_COLUMNS)),
            "event_date date",
        ]
    )


class RequestIngest(StreamJob):
    """Maintains the curated request table. ``lookups`` supplies exclusions, countries, feeds and alerts.

    Requests are stored unscored and scored at read time, so all history reflects the current run's feeds and alerts,
    and micro-batches do not need to read either.
    """

    def __init__(self, spark: SparkSession, folder: str, lookups: Curation) -> None:
        super().__init__(spark, folder, lookups.excluded)
        self.lookups = lookups
        self.table = Ledger(
            spark, f"{folder}/table", _unscored_schema_ddl(REQUEST), "event_date"
        )
        self.addresses = Ledger(
            spark,
            f"{folder}/addresses",
            "clientIP string, event_date date",
            "event_date",
        )
        self.stores = [self.table, self.addresses]

    def prepare(self, requests: DataFrame) -> DataFrame:
        return with_dedup_keys(
            self.excluded.outsiders(requests).select(*REQUEST_FIELDS), REQUEST_FIELDS
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        addresses = batch.select("clientIP", "event_date").distinct()
        self.addresses.admit(
            addresses.withColumn("fingerprint", F.encode("clientIP", "utf-8"))
        )
        self.table.record(
            with_agent_classes(
                with_country(self.table.unseen(batch), self.lookups.countries)
            )
        )

    def result(self) -> DataFrame:
        request_ips = self.addresses.read().select("clientIP")
        addresses = ip_universe(
            self.excluded, in_http=request_ips, is_incident=self.lookups.attackers
        )
        scores = score_addresses(
            addresses, self.lookups.inputs["feed_lines"], self.lookups.sources
        )
        requests = self.excluded.drop(self.table.read())
        return with_reputation(requests, materialize(scores, "reputation")).select(
            *CURATED_REQUEST.names
        )


class WatermarkedIngest(StreamJob):
    """Deduplicates the HTTP or firewall log, as described by ``schema``, without looking up stored rows.

    Spark's state store retains fingerprints for the last ``lateness_seconds`` and evicts older ones. Rows that arrive
    later than that or have no timestamp are routed to the ``late`` ledger; ``result`` adds those that are missing from
    the table. Rows are stored without scores; add them with ``with_reputation``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        excluded: ExcludedAddresses,
        countries: DataFrame,
        schema: StructType,
        lateness_seconds: int = 6 * HOUR,
    ) -> None:
        super().__init__(spark, folder, excluded)
        self.countries = countries
        self.fields = tuple(schema.names)
        self.lateness_seconds = lateness_seconds
        table_schema = StructType.fromDDL(
            f"{_unscored_schema_ddl(schema)}, fingerprint binary, batch_id long"
        )
        self.table = ParquetTable(
            spark, f"{folder}/table", ("event_date", "batch_id"), table_schema
        )
        self.late = Ledger(
            spark, f"{folder}/late", _unscored_schema_ddl(schema), "event_date"
        )
        self.stores = [self.late]

    def prepare(self, log_df: DataFrame) -> DataFrame:
        """Union the deduplicated rows with all incoming rows, since the watermark would silently drop late ones."""
        incoming = with_dedup_keys(
            self.excluded.outsiders(log_df).select(*self.fields), self.fields
        )
        watermarked = incoming.dropna(subset="datetime").withWatermark(
            "datetime", f"{self.lateness_seconds} seconds"
        )
        deduped = watermarked.dropDuplicates(["datetime", "fingerprint"])
        return deduped.withColumn("is_first", F.lit(True)).unionByName(
            incoming.withColumn("is_first", F.lit(False))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        curated = with_agent_classes(with_country(batch, self.countries))
        event_time = F.col("datetime")
        max_event_time = (
            self.table.read(self.table.partition_names()[-1:])
            .agg(F.max(event_time))
            .scalar()
        )
        is_late = event_time.isNull() | (
            event_time <= add_seconds(max_event_time, -self.lateness_seconds)
        )
        self.late.admit(curated.filter(~F.col("is_first") & is_late).drop("is_first"))
        deduped = curated.filter("is_first").drop("is_first")
        self.table.replace_partitions(deduped.withColumn("batch_id", F.lit(batch_id)))

    def result(self) -> DataFrame:
        late_rows = self.late.read()
        stored_fingerprints = matching(self.table, late_rows, ["fingerprint"]).select(
            "fingerprint"
        )
        missing_rows = adaptive_skew_join(
            late_rows, stored_fingerprints, ["fingerprint"], "left_anti"
        )
        return (
            self.table.read()
            .drop("batch_id")
            .unionByName(missing_rows)
            .drop("event_date", "fingerprint")
        )
