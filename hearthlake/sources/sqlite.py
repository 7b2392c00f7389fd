"""Parallel table reads from a SQLite file, without a JDBC driver."""

import math
import sqlite3
from collections.abc import Callable, Collection, Iterator
from contextlib import closing
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from hearthlake.errors import SourceError
from hearthlake.files import Location
from hearthlake.scratch import application_folder, runs_on_one_machine

# A table is split evenly across all cores, with the rows per task clamped to this range.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 500_000
ROWS_PER_BATCH = 20_000

# SQLite's type affinity rules in order of precedence: keywords in the declared type, and the matching Spark type.
_AFFINITIES = (
    (("INT",), LongType()),
    (("CHAR", "CLOB", "TEXT"), StringType()),
    (("BLOB",), BinaryType()),
    (("REAL", "FLOA", "DOUB"), DoubleType()),
)
# Common SQLite file extensions, and the magic bytes that start every SQLite file.
_SUFFIXES = (".sqlite", ".sqlite3", ".db")
_HEADER = b"SQLite format 3\0"


def is_sqlite_file(location: Location) -> bool:
    """Detect a SQLite file by its extension or magic bytes."""
    if location.name.endswith(_SUFFIXES):
        return True
    return (
        location.exists()
        and location.is_file()
        and location.read_bytes(len(_HEADER)) == _HEADER
    )


def read_sqlite_table(
    spark: SparkSession,
    path: str,
    table: str,
    rows_per_task: int | None = None,
    unchecked: Collection[str] = (),
) -> DataFrame:
    """Read a table from a SQLite file. Columns without a fixed type are read as strings.

    Integer columns listed in ``unchecked`` are also read as strings, so the caller can validate them.
    Each task opens the file read-only and scans one range of the table's clustering key. No range exceeds the
    per-task row limit, however sparse the IDs are.
    """
    db_file = _ensure_executor_access(Location(spark, path))
    mounted_path = db_file.mounted_path()
    spark_file_name = db_file.name

    def connect() -> closing[sqlite3.Connection]:
        local_path = Path(mounted_path or SparkFiles.get(spark_file_name)).absolute()
        return closing(sqlite3.connect(f"{local_path.as_uri()}?mode=ro", uri=True))

    def get_rows_per_task(n_rows: int) -> int:
        rows_per_core = math.ceil(n_rows / spark.sparkContext.defaultParallelism)
        return rows_per_task or min(
            max(rows_per_core, MIN_ROWS_PER_TASK), MAX_ROWS_PER_TASK
        )

    try:
        with connect() as database:
            schema, queries = _plan_reads(database, table, unchecked, get_rows_per_task)
    except sqlite3.Error as error:
        raise SourceError(f"cannot read table {table} of {path}: {error}") from error
    arrow_schema = to_arrow_schema(schema)

    def read_ranges(
        index_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with connect() as database:
            for query_index in (
                query_index
                for batch in index_batches
                for query_index in batch["id"].to_pylist()
            ):
                cursor = database.execute(*queries[query_index])
                while rows := cursor.fetchmany(ROWS_PER_BATCH):
                    # Arrow's safe cast rejects values such as 1.5, which SQLite allows in an integer column.
                    columns = [
                        pa.array(values).cast(field.type)
                        for values, field in zip(zip(*rows), arrow_schema)
                    ]
                    yield pa.record_batch(columns, schema=arrow_schema)

    return spark.range(len(queries), numPartitions=len(queries)).mapInArrow(
        read_ranges, schema
    )


def _ensure_executor_access(file: Location) -> Location:
    """Return the file if every executor can open it in place; otherwise return a copy in the shared folder.

    SQLite only opens local paths, so a copy that is not on a mount is also distributed to every executor. It must
    outlive any scratch scope, because executors that join later fetch it too.
    """
    if not file.exists():
        raise SourceError(f"there is no database file {file.path}")
    shared_folder = application_folder(file.spark)
    if file.mounted_path() and (
        runs_on_one_machine(file.spark)
        or file.qualified().startswith(shared_folder.qualified())
    ):
        return file
    shared_copy = shared_folder.new_folder("database")
    file.copy_to(shared_copy)
    if not shared_copy.mounted_path():
        file.spark.sparkContext.addFile(shared_copy.qualified())
    return shared_copy


def _plan_reads(
    database: sqlite3.Connection,
    table: str,
    unchecked: Collection[str],
    get_rows_per_task: Callable[[int], int],
) -> tuple[StructType, list[tuple]]:
    """Return the table schema and one ``(query, parameters)`` pair per task."""
    columns = database.execute(
        "SELECT name, type, pk FROM pragma_table_info(?)", [table]
    ).fetchall()
    if not columns:
        raise sqlite3.OperationalError("no such table")
    types = {name: _spark_type(declared_type) for name, declared_type, _ in columns}
    types |= {
        name: None
        for name, dtype in types.items()
        if name.lower() in unchecked and dtype == LongType()
    }
    projection = ", ".join(
        _quote_identifier(name) if dtype else f"CAST({_quote_identifier(name)} AS TEXT)"
        for name, dtype in types.items()
    )
    schema = StructType(
        [StructField(name, dtype or StringType()) for name, dtype in types.items()]
    )
    base_query = f"SELECT {projection} FROM {_quote_identifier(table)}"

    key = _find_clustering_key(database, table, columns)
    range_starts = (
        _compute_range_starts(database, table, key, get_rows_per_task) if key else []
    )
    if not range_starts:
        return schema, [(base_query, ())]
    bounded_queries = [
        (f"{base_query} WHERE {key} >= ? AND {key} < ?", bounds)
        for bounds in pairwise(range_starts)
    ]
    return schema, [
        *bounded_queries,
        (f"{base_query} WHERE {key} >= ?", range_starts[-1:]),
    ]


def _find_clustering_key(
    database: sqlite3.Connection, table: str, columns: list[tuple]
) -> str | None:
    """Return the non-null column that SQLite clusters the table by, or ``None`` if unavailable, as for a view."""
    table_type, without_rowid = database.execute(
        "SELECT type, wr FROM pragma_table_list(?)", [table]
    ).fetchone()
    if table_type != "table":
        return None
    if without_rowid:
        return next(
            _quote_identifier(name)
            for name, _, pk_position in columns
            if pk_position == 1
        )
    column_names = {name.lower() for name, _, _ in columns}
    return next(
        (alias for alias in ("rowid", "_rowid_", "oid") if alias not in column_names),
        None,
    )


def _compute_range_starts(
    database: sqlite3.Connection,
    table: str,
    key: str,
    get_rows_per_task: Callable[[int], int],
) -> list:
    """Return each range's lower bound, using min and max for dense integer keys and an index scan otherwise."""
    key_query = f"SELECT {key} FROM {_quote_identifier(table)}"
    bounds_query = f"SELECT ({key_query} ORDER BY 1 LIMIT 1), ({key_query} ORDER BY 1 DESC LIMIT 1), page_count * page_size"
    min_key, max_key, file_bytes = database.execute(
        f"{bounds_query} FROM pragma_page_count, pragma_page_size"
    ).fetchone()
    if type(min_key) is type(max_key) is int and max_key - min_key < file_bytes:
        return list(
            range(min_key, max_key + 1, get_rows_per_task(max_key - min_key + 1))
        )
    rows_per_task = get_rows_per_task(
        *database.execute(f"SELECT count(*) FROM {_quote_identifier(table)}").fetchone()
    )
    range_starts = []
    start_row = database.execute(f"{key_query} ORDER BY 1 LIMIT 1").fetchone()
    while start_row:
        range_starts.append(start_row[0])
        next_start_query = f"{key_query} WHERE {key} > ? ORDER BY 1 LIMIT 1 OFFSET ?"
        start_row = database.execute(
            next_start_query, [start_row[0], rows_per_task - 1]
        ).fetchone()
    return range_starts


def _spark_type(declared_type: str) -> DataType | None:
    return next(
        (
            dtype
            for keywords, dtype in _AFFINITIES
            if any(keyword in declared_type.upper() for keyword in keywords)
        ),
        None,
    )


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
