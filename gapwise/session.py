"""SparkSession setup for the CLI and interactive use."""

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Loads, iterative jobs and micro-batches repeat their query plans, so reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_or_create_session(
    master: str | None = None, spark_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset when using ``spark-submit``."""
    builder = SparkSession.builder.appName("gapwise").config(
        map=_DEFAULTS | (spark_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
