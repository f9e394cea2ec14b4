"""SparkSession factory with defaults tuned for the jobs. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs run the same stages many times; caching the generated code avoids recompilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # At Spark's default of 64 MB, copying Arrow batches of arrays or strings to Python dominates task time.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20),
    # Split skewed join partitions even if that adds a shuffle before the downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def create_session(
    name: str = "tastevote", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Entries in `conf` extend and override the defaults."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**_DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )
