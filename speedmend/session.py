"""SparkSession setup for the CLI. Library functions use the caller's session.

Results do not depend on these settings, the session time zone or ANSI mode.
"""

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_DEFAULT_CONFIG = {
    # Observations compress to about three bytes per row, so default-sized input splits would hold too many rows.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the recommended configuration and any `overrides`."""
    spark = (
        SparkSession.builder.appName("speedmend")
        .config(map=_STARTUP_CONFIG | (overrides or {}))
        .getOrCreate()
    )
    for key, value in _DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
