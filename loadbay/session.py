"""Default Spark session configuration. The jobs also run on any other classic (non-Connect) session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when partitions are within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Keep the last value for duplicate JSON keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With isolation enabled, each streaming query run starts its own Python workers and recompiles its code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_session(
    app_name: str = "loadbay", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session, with ``settings`` overriding the package defaults."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )
