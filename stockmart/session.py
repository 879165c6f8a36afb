"""SparkSession builders for the CLI. Every job also accepts an existing session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # AQE chooses broadcast joins from runtime statistics and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A merge generates more classes than the default codegen cache holds; later merges reuse them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session whose master and resources come from ``spark-submit`` or ``settings``."""
    conf = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("stockmart").config(map=conf).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local-mode session tuned for data on local disk."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": str(cores),
            # Listing a local directory on the driver is faster than launching a listing job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
            # Small tables still have many date partitions and per-file overhead, so use all cores.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
            # The default grows with the heap, and every sort and broadcast takes at least one page.
            "spark.buffer.pageSize": "2m",
            **(settings or {}),
        }
    )
