"""Command-line interface for the jobs. Each command is a function whose parameters define its options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesift import filesystem
from gatesift.maintenance import (
    backfill,
    compaction,
    inspection,
    merge,
    purge,
    recent,
    repair,
    rescore,
    scrub,
)
from gatesift.maintenance.hourly_store import by_delivery, hourly_store
from gatesift.operators.cleaning import ExcludedAddresses
from gatesift.operators.reputation import DEFAULT_SOURCES, ThreatSources
from gatesift.plans import publish, rebuild
from gatesift.plans.curation import Curation
from gatesift.plans.warehouse import Warehouse, tally
from gatesift.queries.catalog import named_queries
from gatesift.reports.feeds import validate_feeds
from gatesift.reports.incidents import Decoy
from gatesift.session import build_session
from gatesift.sources.files import list_files, pieces_of
from gatesift.sources.lookups import feed_files, find_feeds, read_feeds
from gatesift.sources.raw_store import RawStore
from gatesift.sources.records import LOGS
from gatesift.sources.responses import flatten_responses
from gatesift.sources.tables import InputTables
from gatesift.streaming import alerts, ingest, monitors, raw_files
from gatesift.streaming.job import stream_table

MAX_DISPLAY_ROWS = 40

OPTION_HELP = {
    "inputs": "folder with the Parquet input tables",
    "tables": "folder of the curated tables",
    "raw": "folder with the raw JSON files below firewall/, http/ and incident/",
    "feeds": "folder with one <feed>.txt per threat feed",
    "sources": 'JSON that overrides the threat sources, such as {"address_feeds": ["Mine"], "network_feeds": []}',
    "countries": "CSV file with the columns Name and Code",
    "exclude": "the operator's own addresses, separated by commas",
    "output": "folder to write into; this command's earlier output there is replaced",
    "store": "folder of the store to change",
    "token": "the decoy token that the incident reports look at",
    "bait_path": "the path at which that decoy was left",
    "now": "ISO 8601 time with an offset to count back from, if not the present",
    "since": "a UTC day, as yyyy-mm-dd, from which to curate all days again even if they look unchanged",
    "raw_storage": 'JSON with S3A settings for the bucket of the raw files, such as {"endpoint": "..."}',
    "feeds_storage": "the same for the bucket of the feeds",
    "keep_extra": "carry undeclared columns of the logs into the tables",
    "settle": "also write the new scores into the stored rows, for tools that read the files directly",
    "small_mb": "size in MB below which a file is merged",
    "layout": "hourly for firewall events by hour, requests for requests by date and zone",
    "days": "number of days to repair",
    "dry_run": "report what would change and change nothing",
    "skip_failed_slots": "leave an hour alone if any of its responses has failed",
    "landing": "folder in which new input arrives",
    "state": "folder for the job's progress and result",
    "name": "name of the query or streaming job",
    "statement": "Spark SQL over the tables http, firewall and incidents",
}

# JSON store layout -> (store factory, source table name, partitioning function).
STORE_LAYOUTS = {
    "hourly": (hourly_store, "firewall_events", by_delivery),
    "requests": (purge.request_store, "http_requests", purge.by_date_and_zone),
}


def _build_exclusion_settings(spark: SparkSession, exclude: str) -> DataFrame:
    return spark.range(1).select(F.lit(exclude).alias("ip_list"))


def _parse_threat_sources(overrides: str) -> ThreatSources:
    return ThreatSources(**json.loads(overrides))


def _get_choice(choices: dict, name: str):
    if name not in choices:
        raise SystemExit(f"unknown name '{name}'; choose from: {', '.join(choices)}")
    return choices[name]


def _build_backfill_slots(now: str, days: int) -> backfill.Slots:
    return backfill.Slots(
        datetime.fromisoformat(now) if now else datetime.now(UTC), days
    )


def _build_raw_store(
    spark: SparkSession,
    sources: ThreatSources,
    raw: str,
    feeds: str,
    countries: str,
    exclude: str,
    raw_storage: str = "{}",
    feeds_storage: str = "{}",
) -> RawStore:
    """Build a ``RawStore``. Commands with a ``raw_store`` parameter expose these options instead."""
    filesystem.configure_storage(spark, raw, json.loads(raw_storage))
    filesystem.configure_storage(spark, feeds, json.loads(feeds_storage))
    return RawStore(
        spark,
        raw,
        feed_files(feeds, sources.feeds),
        countries,
        _build_exclusion_settings(spark, exclude),
    )


def run_rebuild(
    spark: SparkSession,
    inputs: str,
    tables: str,
    sources: ThreatSources,
    keep_extra: bool = False,
) -> DataFrame:
    """Rebuild the curated tables from Parquet inputs."""
    return tally(rebuild.rebuild(spark, inputs, tables, sources, keep_extra))


def run_ingest(
    spark: SparkSession, raw_store: RawStore, tables: str, sources: ThreatSources
) -> DataFrame:
    """Rebuild the curated tables from raw JSON files, text feeds and a country list."""
    return tally(rebuild.rebuild_from_files(raw_store, tables, sources))


def run_publish(
    spark: SparkSession, tables: str, output: str, token: str, bait_path: str
) -> DataFrame:
    """Publish all reports from the existing curated tables."""
    pages = publish.report_pages(
        Warehouse(spark, tables).open_tables(), Decoy(token, bait_path)
    )
    return publish.publish(spark, pages, output)


def run_refresh(
    spark: SparkSession,
    inputs: str,
    output: str,
    token: str,
    bait_path: str,
    sources: ThreatSources,
) -> DataFrame:
    """Rebuild and publish in one run."""
    return publish.refresh(spark, inputs, output, Decoy(token, bait_path), sources)


def run_update(
    spark: SparkSession,
    raw_store: RawStore,
    state: str,
    token: str,
    bait_path: str,
    sources: ThreatSources,
) -> DataFrame:
    """Incrementally load changed raw files, keep historical scores up to date, and publish all reports."""
    return raw_files.refresh_from_files(
        raw_store, state, Decoy(token, bait_path), sources
    )


def run_recent(
    spark: SparkSession,
    inputs: str,
    tables: str,
    sources: ThreatSources,
    since: str = "",
    keep_extra: bool = False,
) -> DataFrame:
    """Reprocess only the days that changed in the Parquet inputs, and refresh all scores."""
    warehouse = Warehouse(spark, tables)
    start_date = date.fromisoformat(since) if since else None
    return tally(
        recent.refresh_recent_days(
            InputTables(spark, inputs, keep_extra), warehouse, start_date, sources
        )
    )


def run_rescore(
    spark: SparkSession,
    tables: str,
    feeds: str,
    sources: ThreatSources,
    settle: bool = False,
) -> DataFrame:
    """Rescore the curated tables using newly downloaded threat feeds."""
    feeds_df = read_feeds(spark, feed_files(feeds, sources.feeds))
    return rescore.refresh_scores(Warehouse(spark, tables), feeds_df, sources, settle)


def run_backfill(
    spark: SparkSession,
    inputs: str,
    store: str,
    now: str = "",
    days: int = 14,
    dry_run: bool = False,
    skip_failed_slots: bool = False,
) -> DataFrame:
    """Overwrite recent hours in the hourly firewall store from saved API responses."""
    curation = Curation.of(spark, inputs)
    backfill_inputs = (
        curation.inputs["api_responses"],
        curation.inputs["site_zones"],
        curation.excluded,
    )
    return backfill.backfill(
        hourly_store(spark, store),
        *backfill_inputs,
        _build_backfill_slots(now, days),
        dry_run,
        skip_failed_slots,
    )


def run_repair(
    spark: SparkSession,
    raw_store: RawStore,
    inputs: str,
    state: str,
    sources: ThreatSources,
    now: str = "",
    days: int = 14,
    dry_run: bool = False,
) -> DataFrame:
    """Backfill and scrub a raw store's hourly JSON arrays, then refresh the tables maintained by the update command."""
    input_dfs = (
        InputTables(spark, inputs)[name] for name in ("api_responses", "site_zones")
    )
    return repair.repair(
        raw_store, state, *input_dfs, _build_backfill_slots(now, days), dry_run, sources
    )


def run_compact(spark: SparkSession, store: str, small_mb: int = 64) -> DataFrame:
    """Compact small files in a Parquet request store partitioned by event_date."""
    table = compaction.loaded_requests(
        spark, filesystem.require_path(spark, store, "store")
    )
    return compaction.compact(table, small_mb * 1024 * 1024)


def run_merge(spark: SparkSession, inputs: str, store: str) -> DataFrame:
    """Insert missing events from saved API responses into an event table, and show the inserted rows."""
    curation = Curation.of(spark, inputs)
    events_df = flatten_responses(
        curation.inputs["api_responses"], curation.inputs["site_zones"]
    )
    return merge.merge_events(
        merge.event_table(spark, store), events_df, curation.excluded
    ).filter("inserted")


def run_scrub(
    spark: SparkSession, raw: str, exclude: str, dry_run: bool = False
) -> DataFrame:
    """Remove excluded IP addresses from firewall files in JSON array format."""
    return scrub.scrub(
        spark,
        raw,
        ExcludedAddresses(_build_exclusion_settings(spark, exclude)),
        dry_run,
    )


def run_store(spark: SparkSession, layout: str, inputs: str, store: str) -> DataFrame:
    """Write a raw log to a new JSON store, and count the rows in each partition."""
    open_store, source_table, partition_rows = _get_choice(STORE_LAYOUTS, layout)
    if filesystem.exists(spark, store):
        raise SystemExit(f"{store} exists already")
    table = open_store(spark, store)
    table.append(partition_rows(InputTables(spark, inputs)[source_table]))
    return table.read_lines().groupBy(*table.partition_by).count()


def run_purge(
    spark: SparkSession, layout: str, store: str, exclude: str, dry_run: bool = False
) -> DataFrame:
    """Remove excluded IP addresses from a JSON store."""
    open_store, *_ = _get_choice(STORE_LAYOUTS, layout)
    table = open_store(spark, filesystem.require_path(spark, store, "store"))
    return purge.purge_excluded_addresses(
        table, ExcludedAddresses(_build_exclusion_settings(spark, exclude)), dry_run
    )


def run_check_files(spark: SparkSession, raw: str, output: str) -> DataFrame:
    """Report data lost when parsing each raw file, and copy corrupt files to a quarantine table."""
    return inspection.quarantine_corrupt_files(
        pieces_of(list_files(spark, raw, *LOGS), raw), f"{output}/quarantine"
    )


def run_check_feeds(spark: SparkSession, feeds: str, output: str) -> DataFrame:
    """Count each feed's lines by type, and write invalid lines to a rejects table."""
    return validate_feeds(
        read_feeds(spark, find_feeds(spark, feeds)), f"{output}/rejects"
    )


def run_stream(
    spark: SparkSession,
    name: str,
    landing: str,
    inputs: str,
    state: str,
    sources: ThreatSources,
    bait_path: str = "",
) -> DataFrame:
    """Run an incremental job on the data that has arrived since its last run."""
    curation = Curation(InputTables(spark, inputs), sources)
    common_args = (spark, state, curation.excluded)

    def read_stream(table: str) -> DataFrame:
        return stream_table(spark, table, f"{landing}/{table}")

    jobs = {
        "requests": lambda: ingest.RequestIngest(spark, state, curation).drain(
            read_stream("http_requests")
        ),
        "firewall-files": lambda: raw_files.FirewallFileIngest(
            *common_args, landing
        ).catch_up(),
        "hourly-traffic": lambda: monitors.HourlyTraffic(*common_args).drain(
            read_stream("http_requests")
        ),
        "block-bursts": lambda: monitors.BlockBursts(*common_args).drain(
            read_stream("firewall_events")
        ),
        "feed-hits": lambda: monitors.FeedHits(
            *common_args, curation.inputs["feed_lines"], sources
        ).drain(read_stream("http_requests")),
        "attackers": lambda: alerts.AttackerRecords(*common_args).drain(
            read_stream("incident_alerts")
        ),
        "episodes": lambda: alerts.AttackEpisodes(*common_args).drain(
            read_stream("incident_alerts")
        ),
        "alert-context": lambda: alerts.AlertContext(*common_args, bait_path).drain(
            read_stream("incident_alerts"), read_stream("http_requests")
        ),
    }
    if name == "alert-context" and not bait_path:
        raise SystemExit("alert-context needs --bait-path")
    return _get_choice(jobs, name)()


def run_query(spark: SparkSession, name: str, inputs: str) -> DataFrame:
    """Answer one named query, such as http.top_paths, from the Parquet inputs."""
    return _get_choice(named_queries(), name)(spark, inputs)


def run_sql(spark: SparkSession, tables: str, statement: str) -> DataFrame:
    """Run a SQL statement on the curated tables."""
    Warehouse(spark, tables).open_tables()
    return spark.sql(statement)


COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "rebuild": run_rebuild,
    "ingest": run_ingest,
    "publish": run_publish,
    "refresh": run_refresh,
    "update": run_update,
    "recent": run_recent,
    "rescore": run_rescore,
    "store": run_store,
    "backfill": run_backfill,
    "repair": run_repair,
    "compact": run_compact,
    "merge": run_merge,
    "scrub": run_scrub,
    "purge": run_purge,
    "check-files": run_check_files,
    "check-feeds": run_check_feeds,
    "stream": run_stream,
    "query": run_query,
    "sql": run_sql,
}


def _get_command_options(func: Callable) -> dict[str, inspect.Parameter]:
    options = dict(list(inspect.signature(func).parameters.items())[1:])
    return (
        _get_command_options(_build_raw_store) | options
        if options.pop("raw_store", None)
        else options
    )


def _call_with_options(func: Callable, spark: SparkSession, options: dict):
    param_names = list(inspect.signature(func).parameters)[1:]
    return func(
        spark,
        *(
            (
                _call_with_options(_build_raw_store, spark, options)
                if name == "raw_store"
                else options[name]
            )
            for name in param_names
        ),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gatesift", description="Web-security log analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, func in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__
        )
        for option in _get_command_options(func).values():
            flag = f"--{option.name.replace('_', '-')}"
            help_text = OPTION_HELP[option.name]
            if option.annotation is bool:
                subparser.add_argument(flag, action="store_true", help=help_text)
            elif option.annotation is ThreatSources:
                subparser.add_argument(
                    flag,
                    type=_parse_threat_sources,
                    default=DEFAULT_SOURCES,
                    help=help_text,
                )
            else:
                required = option.default is option.empty
                subparser.add_argument(
                    flag,
                    type=option.annotation,
                    required=required,
                    default=option.default,
                    help=help_text,
                )
        subparser.add_argument(
            "--save",
            help="write the whole result to this new Parquet folder instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, then show the first rows of its result or save the full result as Parquet."""
    options = vars(_build_parser().parse_args(argv))
    func = COMMANDS[options.pop("command")]
    save_path = options.pop("save")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("gatesift").setLevel(logging.INFO)
    try:
        result_df = _call_with_options(func, spark or build_session(), options)
    except filesystem.MissingInputError as error:
        raise SystemExit(str(error)) from error
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=60)
