"""SparkSession factory and recommended configuration."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Static configs that cannot be changed after Spark starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The default codegen cache is too small, forcing recompilation on every refresh and micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Performance tuning only; the jobs produce the same results with Spark's defaults.
RECOMMENDED_SETTINGS = {
    # Hot-key rows compress well, so partition sizes understate the skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Use a shuffled hash join when lookup partitions are small, to avoid sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Listing a few years of monthly partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}


def build_session(
    app_name: str = "tallyloom",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Build a session with the recommended settings, unless overridden by `settings` or spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map=_STARTUP_SETTINGS | (settings or {})).getOrCreate()
    for key in RECOMMENDED_SETTINGS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, RECOMMENDED_SETTINGS[key])
    return spark
