"""SparkSession factory with defaults tuned for these jobs."""

from pyspark.sql import SparkSession

# These settings affect performance only, not results.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Area keys are skewed: a single area can appear in a third of all searches.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # For unhinted joins, prefer shuffled hash join to sort-merge join when one side's partitions are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Iterations and batches repeat their plans; the default cache size of 100 classes would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and cluster resources come from spark-submit or ``settings``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("WARN")
    return spark
