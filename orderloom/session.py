"""SparkSession builder with the recommended configuration for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Optimize skewed joins even when it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A workflow run generates several hundred classes, but the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # With isolation enabled, executors resolve names in generated code through a remote class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # Every AQE update renders the full plan for listeners, and "simple" is the cheapest mode.
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site of every column expression triples plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. These settings do not affect results, so any session can be used."""
    builder = SparkSession.builder.appName("orderloom").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
