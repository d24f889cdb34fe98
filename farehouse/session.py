"""Spark session setup for the CLI."""

from pyspark.sql import SparkSession

# None of these settings affect results.
SETTINGS = {
    # AQE sizes the output files and splits skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    # A run repeats more distinct stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With one session per application, a class loader per session only slows down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName("farehouse").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
