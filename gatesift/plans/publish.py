"""End-to-end scheduled job: rebuild the curated tables and write the results for every report page."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesift.functions.times import utc_text
from gatesift.operators.reputation import DEFAULT_SOURCES, ThreatSources
from gatesift.plans.rebuild import rebuild
from gatesift.reports import incidents, paths, threats, traffic
from gatesift.reports.incidents import Decoy
from gatesift.schemas import MANIFEST
from gatesift.sources.stores import ParquetTable
from gatesift.workspace import empty_frame, materialize, run_concurrently

Pages = dict[str, dict[str, Callable[[], DataFrame]]]


def _traffic_pages(logs: dict[str, DataFrame]) -> Pages:
    """Build each log's panels from materialized summaries, so each log is scanned only three times in total."""
    summary_specs = [(page, summary) for page in logs for summary in traffic.SUMMARIES]
    tasks = (
        partial(materialize, summary(logs[page]), summary.__name__)
        for page, summary in summary_specs
    )
    pages = {page: {} for page in logs}
    for (page, summary), summary_df in zip(
        summary_specs, run_concurrently(logs["http"].sparkSession, tasks)
    ):
        panels = (
            panel
            for panel in traffic.SUMMARIES[summary]
            if page == "waf" or panel not in traffic.FIREWALL_ONLY
        )
        pages[page] |= {panel.__name__: partial(panel, summary_df) for panel in panels}
    return pages


def report_pages(tables: dict[str, DataFrame], decoy: Decoy) -> Pages:
    """Return all report builders, keyed by page and name. The ``threat`` page is the public view of ``members``."""
    http, alerts = tables["http"], tables["incidents"]
    return _traffic_pages({"http": http, "waf": tables["firewall"]}) | {
        "threat": {
            "incidents_summary": partial(incidents.earliest_incidents, alerts),
            "token_incident": partial(incidents.token_users, alerts, decoy.token),
            "consensus_threat_indicators": partial(threats.consensus_indicators, http),
            "suspicious_requests": partial(threats.suspicious_requests, http),
            "unknown_ua": partial(threats.unknown_agent_sample, http),
        },
        "members": {
            "attackers": partial(incidents.attackers, alerts),
            "incidents_summary": partial(incidents.incidents_summary, alerts),
            "attack_chain": partial(incidents.attack_chain, alerts, http, decoy),
            "high_entropy": partial(paths.high_entropy, http),
        },
    }


def publish(spark: SparkSession, pages: Pages, results_dir: str) -> DataFrame:
    """Write each report as Parquet to ``results_dir/page=.../report=...`` and return the manifest.

    ``results_dir/manifest`` lists every written report with its ``row_count``. It is truncated first and written last,
    so consumers can distinguish a complete run from an interrupted one. Reports run concurrently, as each reads
    few columns and returns few rows. If any report fails, the job fails.
    """

    def write_report(page: str, report: str) -> None:
        pages[page][report]().write.mode("overwrite").parquet(report_dirs[page, report])

    report_dirs = {
        (page, name): f"{results_dir}/page={page}/report={name}"
        for page in pages
        for name in pages[page]
    }
    manifest = ParquetTable(spark, f"{results_dir}/manifest", schema=MANIFEST)
    manifest.overwrite(empty_frame(spark, MANIFEST))
    run_concurrently(
        spark, (partial(write_report, page, report) for page, report in report_dirs)
    )

    results = (
        spark.read.schema(MANIFEST[:2])
        .option("basePath", results_dir)
        .parquet(*report_dirs.values())
    )
    keys = spark.tvf.explode(F.lit([list(key) for key in report_dirs])).selectExpr(
        "col[0] AS page", "col[1] AS report"
    )
    row_counts = results.groupBy("page", "report").agg(F.count("*").alias("row_count"))
    manifest.overwrite(keys.join(row_counts, ["page", "report"], "left").fillna(0))
    return manifest.read()


def read_summary_metrics(spark: SparkSession, results_dir: str) -> DataFrame:
    """Read all published results into one DataFrame of ``page``, ``report``, ``label`` and ``total``.

    Traffic panels and the consensus threat indicators contribute each of their labels with its count. Every other
    report contributes a single row with a null label and its row count.
    """

    def read_report_metrics(page: str, report: str) -> DataFrame:
        report_df = spark.read.parquet(f"{results_dir}/page={page}/report={report}")
        label_col, total_col = (
            ("matched_feeds", "hits") if page == "threat" else report_df.columns
        )
        label_expr = (
            utc_text(label_col)
            if dict(report_df.dtypes)[label_col] == "timestamp"
            else F.col(label_col)
        )
        return report_df.select(F.lit(page), F.lit(report), label_expr, total_col)

    manifest = ParquetTable(spark, f"{results_dir}/manifest", schema=MANIFEST).read()
    has_labels = F.col("page").isin("http", "waf") | (
        F.col("report") == "consensus_threat_indicators"
    )
    row_counts = manifest.filter(~has_labels).select(
        "page", "report", F.lit(None).cast("string"), "row_count"
    )
    metric_dfs = run_concurrently(
        spark,
        (
            partial(read_report_metrics, row.page, row.report)
            for row in manifest.filter(has_labels).collect()
        ),
    )
    return reduce(
        DataFrame.union, metric_dfs, row_counts.toDF("page", "report", "label", "total")
    )


def refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    decoy: Decoy,
    sources: ThreatSources = DEFAULT_SOURCES,
) -> DataFrame:
    """Rebuild the curated tables in ``output_dir/tables``, then publish all reports to ``output_dir/results``."""
    tables = rebuild(spark, input_dir, f"{output_dir}/tables", sources)
    return publish(spark, report_pages(tables, decoy), f"{output_dir}/results")
