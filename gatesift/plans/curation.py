"""Lazy pipeline stages that transform the raw inputs into the three curated tables."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesift.operators.cleaning import (
    DailyVolume,
    ExcludedAddresses,
    dedup_firewall,
    dedup_http,
)
from gatesift.operators.enrich import (
    AGENT_CLASS_COLUMNS,
    build_country_dimension,
    flatten_incidents,
    locate_incidents,
    look_up_agent_classes,
    with_agent_classes,
    with_country,
)
from gatesift.operators.joins import prefilter_by_keys
from gatesift.operators.reputation import (
    DEFAULT_SOURCES,
    SCORE_COLUMNS,
    ThreatSources,
    ip_universe,
    score_addresses,
    with_reputation,
)
from gatesift.schemas import EVENT_FIELDS, REQUEST_FIELDS
from gatesift.sources.tables import Inputs, InputTables
from gatesift.workspace import materialize

TRAFFIC_INPUTS = {"http": "http_requests", "firewall": "firewall_events"}
TRAFFIC_FIELDS = {"http": REQUEST_FIELDS, "firewall": EVENT_FIELDS}

# At or above this row count, building a lookup of distinct user agents is cheaper than classifying every row.
AGENT_LOOKUP_ROWS = 500_000


class Curation:
    """Pipeline stages between the raw logs and the curated tables.

    Each stage reads only the inputs it needs, on first use. Reports that need no threat scores can start from
    ``requests`` or ``events``, and reports unaffected by duplicates can start from the ``delivered`` rows.
    """

    def __init__(
        self, inputs: Inputs, sources: ThreatSources = DEFAULT_SOURCES
    ) -> None:
        self.inputs = inputs
        self.sources = sources
        self._reputations: dict[frozenset[str], DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, input_dir: str) -> "Curation":
        """Create a pipeline over the Parquet input tables in ``input_dir``."""
        return cls(InputTables(spark, input_dir))

    @cached_property
    def excluded(self) -> ExcludedAddresses:
        return ExcludedAddresses(self.inputs["exclusion_lists"])

    @cached_property
    def countries(self) -> DataFrame:
        return build_country_dimension(self.inputs["country_codes"])

    def delivered(self, log_name: str) -> DataFrame:
        """Return the ``http`` or ``firewall`` rows from non-excluded IPs, before deduplication."""
        return self.excluded.outsiders(self.inputs[TRAFFIC_INPUTS[log_name]])

    @cached_property
    def delivered_requests(self) -> DataFrame:
        return self.delivered("http")

    @cached_property
    def delivered_events(self) -> DataFrame:
        return self.delivered("firewall")

    @cached_property
    def requests(self) -> DataFrame:
        return dedup_http(self.delivered_requests)

    @cached_property
    def events(self) -> DataFrame:
        return dedup_firewall(self.delivered_events)

    @cached_property
    def alerts(self) -> DataFrame:
        """Flattened decoy alerts from non-excluded IPs. Not deduplicated, as each alert is a separate token use."""
        return flatten_incidents(
            self.excluded.outsiders(self.inputs["incident_alerts"], "src_ip")
        )

    @cached_property
    def attackers(self) -> DataFrame:
        """Distinct ``clientIP`` values that triggered a decoy alert."""
        return self.alerts.select(F.col("src_ip").alias("clientIP")).distinct()

    @cached_property
    def agents(self) -> DataFrame:
        """Distinct ``userAgent`` values in the request log, with their classes and ``count`` before deduplication."""
        return materialize(
            with_agent_classes(self.delivered_requests.groupBy("userAgent").count()),
            "agents",
        )

    def requests_for(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the ``requests`` matching ``keys``, prefiltered before the shuffle where possible."""
        return dedup_http(prefilter_by_keys(self.delivered_requests, keys))

    def addresses(self, log_names: Sequence[str] = tuple(TRAFFIC_INPUTS)) -> DataFrame:
        """Return each non-excluded IP in the alerts or the given traffic logs, with flags for where it appears."""
        ips_by_log = {
            f"in_{name}": self.inputs[TRAFFIC_INPUTS[name]].select("clientIP")
            for name in log_names
        }
        return ip_universe(
            self.excluded,
            **ips_by_log,
            is_incident=self.inputs["incident_alerts"].select("src_ip"),
        )

    def scores(self, log_names: Sequence[str] = tuple(TRAFFIC_INPUTS)) -> DataFrame:
        """Compute the threat score of each IP in ``addresses``. An IP's score does not depend on ``log_names``."""
        return score_addresses(
            self.addresses(log_names), self.inputs["feed_lines"], self.sources
        )

    def reputation(self, log_names: Sequence[str] = tuple(TRAFFIC_INPUTS)) -> DataFrame:
        """Return materialized ``scores`` covering at least ``log_names``. Request all logs first to share one copy."""
        for cached_log_names, cached_scores in self._reputations.items():
            if cached_log_names.issuperset(log_names):
                return cached_scores
        return self._reputations.setdefault(
            frozenset(log_names), materialize(self.scores(log_names), "reputation")
        )

    def use_reputation(self, reputation: DataFrame) -> None:
        """Use a precomputed reputation table to score all tables. It must cover all of their IPs."""
        self._reputations = {frozenset(TRAFFIC_INPUTS): reputation}

    def with_scores(self, requests: DataFrame) -> DataFrame:
        """Add ``threat_score`` and ``matched_feeds`` to rows derived from the request log."""
        return with_reputation(
            requests, self.reputation(["http"]), key_source=self.delivered_requests
        )

    @cached_property
    def http(self) -> DataFrame:
        return enrich_log(
            self.requests,
            self.countries,
            self.reputation(["http"]),
            self.delivered_requests,
        )

    @cached_property
    def listed_http(self) -> DataFrame:
        """The rows of ``http`` with a threat score above 0."""
        reputation = self.reputation(["http"])
        is_listed = F.col("threat_score") > 0
        requests = self.requests_for(reputation.filter(is_listed).select("clientIP"))
        return enrich_log(
            requests, self.countries, reputation, self.delivered_requests
        ).filter(is_listed)

    @cached_property
    def firewall(self) -> DataFrame:
        return enrich_log(
            self.events,
            self.countries,
            self.reputation(["firewall"]),
            self.delivered_events,
        )

    @cached_property
    def incidents(self) -> DataFrame:
        return self.curate_alerts(self.inputs["incident_alerts"])

    def curate_alerts(self, raw_alerts: DataFrame) -> DataFrame:
        """Transform a subset of the raw alerts into ``incidents`` rows."""
        flattened = flatten_incidents(self.excluded.outsiders(raw_alerts, "src_ip"))
        return with_reputation(
            locate_incidents(flattened, self.countries), self.reputation([]), "src_ip"
        )


def enrich_log(
    log_df: DataFrame,
    countries: DataFrame,
    reputation: DataFrame,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add country name, threat score and user agent classes to deduplicated requests or firewall events."""
    return with_agent_classes(
        with_reputation(
            with_country(log_df, countries), reputation, key_source=key_source
        )
    )


def curate_by_day(
    log_name: str,
    log_df: DataFrame,
    countries: DataFrame,
    reputation: DataFrame,
    volume: DailyVolume | None = None,
) -> DataFrame:
    """Return the curated ``http`` or ``firewall`` rows, partitioned by ``event_date`` and ready to write.

    The rows are shuffled once. Scores are joined first, since a later shuffle join would lose the date partitioning.
    """
    scored = with_reputation(log_df, reputation)
    volume = volume or DailyVolume(log_df)
    deduped = volume.deduplicate(scored, (*TRAFFIC_FIELDS[log_name], *SCORE_COLUMNS))
    raw_columns = deduped.drop(*SCORE_COLUMNS, "event_date").columns
    geo_enriched = with_country(deduped, countries)
    use_lookup = sum(volume.rows.values()) >= AGENT_LOOKUP_ROWS
    enriched = (
        look_up_agent_classes(geo_enriched, log_df)
        if use_lookup
        else with_agent_classes(geo_enriched)
    )
    return enriched.select(
        *raw_columns, "country_name", *SCORE_COLUMNS, *AGENT_CLASS_COLUMNS, "event_date"
    )
