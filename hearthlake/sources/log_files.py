"""Readers for a single log file or a folder of logs.

A folder may contain plain files at any depth, each a source named by its relative path, or one ``source_file=<name>``
partition per source, as this library writes them, or both. Large files are read in splits, so one large source does
not become one large task.
"""

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from hearthlake.errors import SourceError
from hearthlake.files import Location
from hearthlake.operators.parsing import drop_blank_lines, parse_records
from hearthlake.schema import SEARCH_FIELDS

# The partition of a conversion's output that holds the JSON lines. Reads of that output use only this partition.
ACCEPTED_FOLDER = "outcome=accepted"
_CONVERSION_PARTS = {ACCEPTED_FOLDER, "outcome=rejected", "finished", "checkpoint"}
_SOURCE_FOLDER = "^source_file=([^/]+)/"


def list_sources(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the sources in the folder."""
    location = _resolve_log_folder(spark, folder)
    if location.is_partitioned_by("source_file"):
        return list(location.partitions("source_file"))
    prefix = re.compile(_uri_prefix_pattern(location))
    paths = (
        unquote(prefix.sub("", uri))
        for uri in _lines(spark.read, location).inputFiles()
    )
    return sorted(
        {
            unquote(match[1]) if (match := re.match(_SOURCE_FOLDER, path)) else path
            for path in paths
        }
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``line`` in the folder, including blank lines, with its ``source_file``."""
    return _lines(spark.read, _resolve_log_folder(spark, folder))


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files as they arrive in the folder, with the same schema as ``read_lines``."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return _lines(
        spark.readStream.options(**options), _resolve_log_folder(spark, folder)
    )


def read_json_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each non-blank JSON line into search fields. Invalid lines get nulls, ``bad_line`` and ``problem``."""
    return parse_records(drop_blank_lines(read_lines(spark, folder))).selectExpr(
        "source_file",
        *SEARCH_FIELDS,
        "if(problem IS NULL, NULL, line) AS bad_line",
        "problem",
    )


def _lines(reader: DataFrameReader | DataStreamReader, location: Location) -> DataFrame:
    # Only batch reads can rely on the partition layout; files that arrive later in a stream may not follow it.
    if isinstance(reader, DataFrameReader) and location.is_partitioned_by(
        "source_file"
    ):
        lines_df = reader.schema("value string, source_file string").text(location.path)
    else:
        relative_path = _decode_path(
            F.regexp_replace("_metadata.file_path", _uri_prefix_pattern(location), "")
        )
        partition_value = F.regexp_extract("path", _SOURCE_FOLDER, 1)
        lines_df = (
            reader.text(location.path, recursiveFileLookup=True)
            .withColumn("path", relative_path)
            .withColumn(
                "source_file",
                F.coalesce(_decode_path(F.nullif(partition_value, F.lit(""))), "path"),
            )
        )
    return lines_df.selectExpr("source_file", "value AS line")


def _decode_path(path: Column) -> Column:
    # Escape plus signs first: they are literal in a path, but form decoding turns them into spaces.
    return F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _uri_prefix_pattern(location: Location) -> str:
    """Build a regex for the folder prefix of a file URI. It matches by segment count, so escaping does not matter."""
    n_segments = len(re.findall("[^/]+", location.qualified()))
    return f"^(?:[^/]++/++){{{n_segments - 1 if location.is_file() else n_segments}}}"


def _resolve_log_folder(spark: SparkSession, folder: str) -> Location:
    location = Location(spark, folder)
    if not location.exists():
        raise SourceError(f"there is no log folder {folder}")
    if location.is_file() or not (location / ACCEPTED_FOLDER).exists():
        return location
    if unexpected := sorted(
        {child.name for child in location.children()} - _CONVERSION_PARTS
    ):
        raise SourceError(
            f"{folder} holds converted logs, and beside them {unexpected[0]}, which would not be read"
        )
    return location / ACCEPTED_FOLDER
