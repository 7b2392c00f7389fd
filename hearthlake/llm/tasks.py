"""Helpers for running this package's Python code in Spark tasks on size-limited slices of Arrow batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hearthlake.scratch import application_folder

# Intermediate arrays use many times the memory of the input text, so Spark's batches are sliced down to this size.
SLICE_BYTES = 4 << 20
# Each batch is held off-heap by both the executor and its Python worker. Spark's default is 64 MB.
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = SLICE_BYTES * 7 // 8

type ColumnFunction = Callable[[Column], Column]


def as_arrow_type(ddl: str) -> pa.DataType:
    """Convert a Spark DDL string to an Arrow type. A column list becomes a struct."""
    return to_arrow_type(DataType.fromDDL(ddl))


def slice_batches[T: (pa.Array, pa.RecordBatch)](
    batches: Iterable[T], max_bytes: int = SLICE_BYTES
) -> Iterator[T]:
    """Split batches into slices of at most ``max_bytes``, preserving row order. A single row may exceed the limit."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            step = len(batch) * max_bytes * 7 // (8 * batch.nbytes) or 1
            yield from slice_batches(
                (batch[start : start + step] for start in range(0, len(batch), step)),
                max_bytes,
            )
        else:
            yield batch


def per_value_udf(func: Callable[[Any], Any], result_type: str) -> ColumnFunction:
    """Create a UDF that applies ``func`` to each value. Multiple such UDFs share one Python worker."""
    arrow_type = as_arrow_type(result_type)
    return per_slice_udf(
        lambda values: pa.array(
            [func(value) for value in values.to_pylist()], arrow_type
        ),
        result_type,
    )


def per_slice_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, max_bytes: int = SLICE_BYTES
) -> ColumnFunction:
    """Create a UDF that applies ``func`` to each slice of the input column."""

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch) for batch in _task_slices([values], max_bytes)]
        )

    return _make_arrow_udf(apply, result_type)


def per_task_udf(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]], result_type: str
) -> ColumnFunction:
    """Create an iterator UDF that passes all of a task's slices to ``func``, so it can keep state between slices."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(_task_slices(batches))

    return _make_arrow_udf(apply, result_type)


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict | list[dict]]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to the slices of each partition. ``func`` must yield dicts of columns or lists of rows."""
    schema = pa.schema(as_arrow_type(schema_ddl))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in func(_task_slices(batches)):
            yield (
                pa.RecordBatch.from_pydict
                if isinstance(result, dict)
                else pa.RecordBatch.from_pylist
            )(result, schema)

    _prepare_session(df.sparkSession)
    return df.mapInArrow(apply, schema_ddl)


@cache
def ship_package(context: SparkContext) -> None:
    """Distribute this package to the executors through the shared folder, once per application."""
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    if not package_dir.is_dir():
        return  # Imported from an archive (e.g. via --py-files), which Spark already distributes.
    with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
        for file in package_dir.rglob("*.py"):
            zip_file.write(file, file.relative_to(package_dir.parent))
    folder = application_folder(SparkSession.active())
    name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder.add_file(name, archive.getvalue())
    context.addPyFile((folder / name).qualified())


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package and set the Arrow batch size to about one slice, unless it is already configured."""
    ship_package(spark.sparkContext)
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def _task_slices[T: (pa.Array, pa.RecordBatch)](
    batches: Iterable[T], max_bytes: int = SLICE_BYTES
) -> Iterator[T]:
    # Workers are reused. Sharing one allocator lets memory freed by either Arrow or NumPy be returned to the OS.
    pa.set_memory_pool(pa.system_memory_pool())
    yield from slice_batches(batches, max_bytes)
    pa.system_memory_pool().release_unused()


def _make_arrow_udf(func: Callable, result_type: str) -> ColumnFunction:
    _prepare_session(SparkSession.active())
    # The UDFs are deterministic, but are marked otherwise so Catalyst does not re-evaluate them for each reference.
    return F.arrow_udf(func, result_type).asNondeterministic()
