"""Streaming jobs that incrementally process decoy alerts, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesift.functions.text import fingerprint
from gatesift.functions.times import DAY, HOUR, MINUTE, add_seconds, utc_date
from gatesift.operators.cleaning import ExcludedAddresses
from gatesift.operators.enrich import flatten_incidents
from gatesift.operators.joins import (
    broadcast_if_small,
    prefilter_by_keys,
    adaptive_skew_join,
)
from gatesift.operators.timelines import sessionize, trailing_counts
from gatesift.schemas import REQUEST_FIELDS
from gatesift.sources.stores import collect_partition_values
from gatesift.streaming.job import StreamJob
from gatesift.streaming.state import KeyedTable, Ledger, matching
from gatesift.workspace import materialize


def _flat_alerts(alerts: DataFrame, excluded: ExcludedAddresses) -> DataFrame:
    return flatten_incidents(excluded.outsiders(alerts, "src_ip"))


class AttackerRecords(StreamJob):
    """Maintains one current record per attacker IP. A late-arriving older alert never overwrites a newer one.

    Each alert is converted to the record schema and merged with the stored record. The ledger holds the distinct
    (IP, token) pairs, which gives exact token counts without keeping a list per IP.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        excluded: ExcludedAddresses,
        buckets: int = 8,
    ) -> None:
        super().__init__(spark, folder, excluded)
        self.buckets = buckets
        self.ledger = Ledger(
            spark,
            f"{folder}/ledger",
            "src_ip string, token string, bucket int",
            "bucket",
        )
        schema_ddl = (
            "src_ip string, alerts long, tokens long, first_seen timestamp, last_seen timestamp,"
            " last_token string, last_useragent string, bucket int"
        )
        self.table = KeyedTable(
            spark, f"{folder}/table", schema_ddl, ["src_ip"], "bucket"
        )
        self.stores = [self.ledger, self.table]

    def prepare(self, alerts: DataFrame) -> DataFrame:
        bucket = (
            F.pmod(F.xxhash64("src_ip"), F.lit(self.buckets))
            .cast("int")
            .alias("bucket")
        )
        return _flat_alerts(alerts, self.excluded).select(
            "src_ip", bucket, "timestamp", "token", "useragent"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        ip_token_pairs = batch.select(
            "src_ip",
            "token",
            "bucket",
            fingerprint("src_ip", "token").alias("fingerprint"),
        )
        self.ledger.admit(ip_token_pairs.dropna(subset="token"))
        tokens = self.ledger.matching(batch, ["src_ip"]).select(
            "src_ip", "bucket", F.lit(1).alias("tokens")
        )
        stored = self.table.current(
            matching(self.table.changes, batch, ["src_ip"]), before=batch_id
        ).drop("tokens")
        incoming = batch.select(
            "src_ip",
            "bucket",
            F.lit(1).alias("alerts"),
            F.col("timestamp").alias("first_seen"),
            F.col("timestamp").alias("last_seen"),
            F.col("token").alias("last_token"),
            F.col("useragent").alias("last_useragent"),
        )
        records = stored.unionByName(incoming).unionByName(
            tokens, allowMissingColumns=True
        )
        self.table.upsert(self._merge(records), batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop("bucket")

    @staticmethod
    def _merge(records: DataFrame) -> DataFrame:
        newest_first = (F.isnull("last_seen"), -F.unix_micros("last_seen"))
        tiebreakers = (
            F.isnull("last_token"),
            "last_token",
            F.isnull("last_useragent"),
            "last_useragent",
        )
        latest = F.min(F.struct(*newest_first, *tiebreakers))
        return records.groupBy("src_ip", "bucket").agg(
            F.sum("alerts").alias("alerts"),
            F.count("tokens").alias("tokens"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            latest["last_token"].alias("last_token"),
            latest["last_useragent"].alias("last_useragent"),
        )


class AttackEpisodes(StreamJob):
    """Sessionizes alerts into episodes of continuous activity per token and IP. A late alert can merge two episodes.

    Each alert is treated as a single-alert episode and merged with the stored episodes, so old alerts need not be
    retained. Only episodes for the batch's (token, IP) pairs are merged, and only changed episodes are written.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        excluded: ExcludedAddresses,
        gap_seconds: int = 30 * MINUTE,
    ) -> None:
        super().__init__(spark, folder, excluded)
        self.gap_seconds = gap_seconds
        schema_ddl = (
            "token string, src_ip string, episode_start timestamp, episode_end timestamp, alerts long,"
            " calls array<string>, end_day date"
        )
        self.table = KeyedTable(
            spark,
            f"{folder}/table",
            schema_ddl,
            ["token", "src_ip", "episode_start"],
            "end_day",
        )
        self.stores = [self.table]

    def prepare(self, alerts: DataFrame) -> DataFrame:
        valid_alerts = _flat_alerts(alerts, self.excluded).dropna(
            subset=["token", "timestamp"]
        )
        return valid_alerts.select(
            "token",
            "src_ip",
            F.col("timestamp").alias("episode_start"),
            F.col("timestamp").alias("episode_end"),
            F.lit(1).alias("alerts"),
            F.col("aws_events").alias("calls"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        (min_end_day,) = batch.agg(
            utc_date(add_seconds(F.min("episode_start"), -self.gap_seconds))
        ).first()
        if min_end_day is None:
            return
        keys_df = batch.select("token", "src_ip")
        candidates = self.table.changes.read().filter(F.col("end_day") >= min_end_day)
        candidates = adaptive_skew_join(
            candidates,
            broadcast_if_small(keys_df.distinct(), keys_df),
            keys_df.columns,
            "left_semi",
        )
        stored = materialize(
            self.table.current(candidates, before=batch_id), "episodes"
        )
        merged = self._merge(stored.drop("end_day").unionByName(batch))
        self.table.upsert(self.table.difference(stored, merged), batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop("end_day")

    def _merge(self, episodes: DataFrame) -> DataFrame:
        keys = ["token", "src_ip"]
        calls = sessionize(
            episodes, keys, "episode_start", "episode_end", self.gap_seconds, "start"
        ).select("*", F.posexplode_outer("calls").alias("place", "call"))
        return (
            calls.groupBy(*keys, F.col("start").alias("episode_start"))
            .agg(
                F.max("episode_end").alias("episode_end"),
                F.sum(F.when(F.col("place") > 0, 0).otherwise(F.col("alerts"))).alias(
                    "alerts"
                ),
                F.sort_array(F.collect_set("call")).alias("calls"),
            )
            .withColumn("end_day", utc_date("episode_end"))
        )


class AlertContext(StreamJob):
    """Joins the alert and request streams to summarize each attacker's requests shortly before using a token.

    Both streams are written to one ledger, so either side may arrive first. Each micro-batch recomputes the alerts
    for its own IPs, limited to the days it can affect.
    """

    keys = ("src_ip", "token", "timestamp")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        excluded: ExcludedAddresses,
        bait_path: str,
        lookback_seconds: int = HOUR,
    ) -> None:
        if not 0 < lookback_seconds <= DAY:
            raise ValueError("the lookback must be positive and at most a day")
        super().__init__(spark, folder, excluded)
        self.bait_path = bait_path
        self.lookback_seconds = lookback_seconds
        key_ddl = "src_ip string, token string, timestamp timestamp"
        self.ledger = Ledger(
            spark,
            f"{folder}/ledger",
            f"{key_ddl}, is_alert boolean, is_bait boolean, day date",
        )
        schema_ddl = f"{key_ddl}, requests long, bait_requests long, last_request timestamp, day date"
        self.table = KeyedTable(spark, f"{folder}/table", schema_ddl, self.keys, "day")
        self.stores = [self.ledger, self.table]

    def prepare(self, alerts: DataFrame, requests: DataFrame) -> DataFrame:
        alert_rows = _flat_alerts(alerts, self.excluded).select(
            *self.keys,
            F.lit(True).alias("is_alert"),
            fingerprint(*self.keys).alias("fingerprint"),
        )
        request_rows = self.excluded.outsiders(requests).select(
            F.col("clientIP").alias("src_ip"),
            F.col("datetime").alias("timestamp"),
            F.lit(False).alias("is_alert"),
            (F.col("clientRequestPath") == self.bait_path).alias("is_bait"),
            fingerprint(*REQUEST_FIELDS).alias("fingerprint"),
        )
        events = alert_rows.unionByName(request_rows, allowMissingColumns=True).filter(
            F.col("timestamp").isNotNull()
        )
        return events.withColumn("day", utc_date("timestamp"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.ledger.admit(batch)
        alert_days = _collect_days_in_range(batch, 0, 1)
        history = self.ledger.read(_collect_days_in_range(batch, -1, 1))
        batch_ips = batch.select("src_ip").distinct()
        alerts = history.filter(
            F.col("is_alert") & F.col("day").isin(alert_days)
        ).select(*self.keys, "day")
        alerts = materialize(
            adaptive_skew_join(alerts, batch_ips, ["src_ip"], "left_semi"), "alerts"
        )
        requests = prefilter_by_keys(
            history.filter(~F.col("is_alert")), alerts.select("src_ip").distinct()
        )
        count_conditions = {"requests": F.lit(True), "bait_requests": F.col("is_bait")}
        updates = trailing_counts(
            alerts,
            requests,
            "src_ip",
            "timestamp",
            self.lookback_seconds,
            count_conditions,
            latest="last_request",
        )
        self.table.upsert(updates, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop("day")


def _collect_days_in_range(
    df: DataFrame, start_offset: int, end_offset: int
) -> list[str | None]:
    days = F.sequence(F.date_add("day", start_offset), F.date_add("day", end_offset))
    return collect_partition_values(df.select(F.explode(days).alias("day")), "day")
