"""SparkSession builders and default configuration for gatesift jobs."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One scanner can send a third of all traffic, so split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A refresh generates far more classes than the default cache size of 100, and micro-batches reuse theirs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Keep the state of watermarked streams off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording the Python call site of every column expression makes plans four times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session to accept JSON objects with duplicate keys, keeping the last value.

    Spark only exposes this as a session setting. It affects which records are read, so every job that parses JSON
    sets it.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def build_session(
    app_name: str = "gatesift", settings: dict[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Master, memory and ``spark.checkpoint.dir`` are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )


def local_session(
    cores: int | str = "*", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session tuned for inputs from megabytes to a few gigabytes."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        # Listing local files on the driver is faster than launching a partition discovery job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    }
    return build_session(settings=local_settings | (settings or {}))
