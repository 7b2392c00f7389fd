"""Readers for the portal's tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from hearthlake.errors import SourceError
from hearthlake.files import Location
from hearthlake.schema import FIELD_TYPES, TABLE_SCHEMAS

# Typical size of a Parquet row group, which is read by a single task.
SPLIT_BYTES = 128 << 20


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    return _location(spark, folder, name).exists()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    location = _location(spark, folder, name)
    if not location.exists():
        raise SourceError(f"there is no table {name} at {location.path}")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(location.path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a batch of typed log records. Raise if a search field is missing or has the wrong type."""
    if not Location(spark, path).exists():
        raise SourceError(f"there are no records at {path}")
    records_df = spark.read.parquet(path)
    actual_types = {name.lower(): dtype for name, dtype in records_df.dtypes}
    invalid_fields = [
        field
        for field, expected_type in FIELD_TYPES.items()
        if actual_types.get(field) != expected_type
    ]
    if invalid_fields:
        raise SourceError(
            f"in {path} these fields are missing or of another type: {', '.join(invalid_fields)}"
        )
    return records_df


def stream_table(
    spark: SparkSession,
    input_folder: str,
    name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table's rows from Parquet files as they arrive anywhere under ``input_folder``."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**options)
        .parquet(input_folder, recursiveFileLookup=True)
    )


def search_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the typed, uncleaned log records."""
    return read_table(spark, folder, "search_log")


def geography(spark: SparkSession, folder: str) -> DataFrame:
    """Read the geography hierarchy."""
    return read_table(spark, folder, "geography")


def geography_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the geography change feed of inserts, updates and deletes."""
    return read_table(spark, folder, "geography_changes")


def read_log_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table of log lines, partitioned so that parsing uses all cores.

    Parsing costs far more than reading, so a table too small to provide one split per core is repartitioned.
    """
    lines_df = read_table(spark, folder, name)
    n_cores = spark.sparkContext.defaultParallelism
    is_small = _location(spark, folder, name).size() < n_cores * SPLIT_BYTES
    return lines_df.repartition(n_cores, "line_id") if is_small else lines_df


def _location(spark: SparkSession, folder: str, name: str) -> Location:
    return Location(spark, folder) / f"{name}.parquet"
