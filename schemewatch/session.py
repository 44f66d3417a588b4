"""SparkSession factory with configuration tuned for the jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.app.name": "schemewatch",
    "spark.ui.enabled": "false",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of each column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A calculation run compiles several hundred classes, but the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Entries in `conf` override DEFAULT_SPARK_CONF."""
    return SparkSession.builder.config(
        map=DEFAULT_SPARK_CONF | dict(conf or {})
    ).getOrCreate()
