"""Build a Spark session with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # With isolation enabled, every stream start gets its own class loader and recompiles all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # One chunk of a streaming load generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    # Recording the call site of every column expression slows down the planning of each chunk.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Entries in ``conf`` extend and override ``DEFAULT_SPARK_CONF``."""
    return (
        SparkSession.builder.appName("tillhouse")
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )
