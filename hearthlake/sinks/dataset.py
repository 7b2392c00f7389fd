"""A Parquet dataset with an explicit schema and at most one partition column."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import accumulate
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.files import Location
from hearthlake.scratch import observe_metrics

TARGET_FILE_BYTES = 128 << 20

# The number of salt buckets scales with row count, so small writes still produce one file per partition.
ROWS_PER_SALT = 50_000
MAX_SALTS = 16

# Adjacent rows come from the same search and compress well together, so they are shuffled in blocks.
_BLOCK_ROWS = 256

# Maximum concurrent partition writers per task. A task buffers and sorts its remaining rows only above this limit.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 16

_active_writes: Counter[SparkSession] = Counter()
_writes_lock = Lock()


def isin_null_safe(column: str, values: Collection) -> Column:
    """Return an ``isin`` predicate that also matches nulls when ``values`` contains ``None``."""
    matches_non_null = F.col(column).isin(
        [value for value in values if value is not None]
    )
    return (
        matches_non_null | F.col(column).isNull()
        if None in values
        else matches_non_null
    )


@dataclass(frozen=True)
class Dataset:
    """The location, schema and partitioning of a Parquet dataset.

    Rows that differ only in the ``exploded`` column compress well together, and are written to the same file.
    """

    location: Location
    schema: str
    partition_by: str | None = None
    exploded: str | None = None

    def under(self, folder: Location) -> Dataset:
        """Return a dataset with the same name, schema and partitioning under another folder."""
        return replace(self, location=folder / self.location.name)

    def exists(self) -> bool:
        return self.location.exists()

    def partitions(self) -> dict[str | None, Location]:
        """Map each existing partition value to its folder."""
        return self.location.partitions(self.partition_by)

    def size(self, partitions: Collection[str | None]) -> int:
        """Return the total size of the given partitions in bytes, without opening any files."""
        return sum(
            folder.size()
            for value, folder in self.partitions().items()
            if value in partitions
        )

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the dataset, optionally pruning the scan to the given partitions.

        The explicit schema prevents partition values such as ``'08'`` from being inferred as numbers.
        """
        df = self.location.spark.read.schema(self.schema).parquet(self.location.path)
        return (
            df
            if partitions is None
            else df.filter(isin_null_safe(self.partition_by, partitions))
        )

    def write(
        self, rows: DataFrame, expected_rows: int | None = None, **metrics: Column
    ) -> dict[str, Any]:
        """Overwrite the entire dataset. Return ``n_rows`` and the given metrics for the written rows."""
        return self.save(self.clustered(rows, expected_rows), "overwrite", **metrics)

    def overwrite_partitions(
        self, rows: DataFrame, partitions: Collection[str | None]
    ) -> None:
        """Overwrite only the given partitions with ``rows``. Every row must belong to one of them."""
        partition_struct = F.struct(F.col(self.partition_by).alias("value"))
        written_partitions = self.save(
            rows, "overwrite", "dynamic", values=F.collect_set(partition_struct)
        )["values"]
        # Dynamic overwrite only replaces partitions that receive rows, so truncate the rest explicitly.
        partitions_to_truncate = set(partitions) - {
            row.value for row in written_partitions
        }
        for partition, folder in self.partitions().items():
            if partition in partitions_to_truncate:
                rows.drop(self.partition_by).limit(0).write.parquet(
                    folder.path, mode="overwrite"
                )

    def save(
        self,
        rows: DataFrame,
        mode: str,
        overwrite_mode: str = "static",
        **metrics: Column,
    ) -> dict[str, Any]:
        """Write ``rows`` without repartitioning and return the observed metrics."""
        observed_df, observation = observe_metrics(rows, **metrics)
        with _concurrent_output_writers(rows.sparkSession):
            writer = observed_df.write.option("partitionOverwriteMode", overwrite_mode)
            writer.parquet(self.location.path, mode, self.partition_by)
        return observation.get

    def clustered(self, rows: DataFrame, expected_rows: int | None = None) -> DataFrame:
        """Cluster rows by partition to reduce the file count while avoiding task skew.

        Salting splits each partition into a few buckets, which Spark splits further based on size.
        """
        if not self.partition_by:
            return rows
        n_salts = (
            MAX_SALTS
            if expected_rows is None
            else min(expected_rows // ROWS_PER_SALT + 1, MAX_SALTS)
        )
        hash_cols_sql = ", ".join(
            column for column in rows.columns if column != self.exploded
        )
        salted_df = rows.withColumn(
            "_salt", F.expr(f"pmod(xxhash64({hash_cols_sql}), {n_salts})")
        )
        return salted_df.hint("rebalance", self.partition_by, "_salt").drop("_salt")

    def read_in_shares_of(self, target_file_bytes: int) -> DataFrame:
        """Read and repartition the dataset so each task holds about ``target_file_bytes`` of a single partition."""
        partition_folders = self.partitions()
        if not partition_folders:
            return self.read()

        def lookup_by_partition(lookup_values: list[int]) -> Column:
            # Empty partition values are stored as null, so the empty string is a safe sentinel for null map keys.
            keys = F.lit([value or "" for value in partition_folders])
            return F.map_from_arrays(keys, F.lit(lookup_values))[
                F.coalesce(self.partition_by, F.lit(""))
            ]

        file_counts = [
            math.ceil(folder.size() / target_file_bytes) or 1
            for folder in partition_folders.values()
        ]
        *task_offsets, n_tasks = accumulate(file_counts, initial=0)
        block_id = F.expr(
            f"hash(_metadata.file_name) + _metadata.row_index div {_BLOCK_ROWS}"
        )
        task_id = lookup_by_partition(task_offsets) + F.pmod(
            block_id, lookup_by_partition(file_counts)
        )
        return (
            self.read()
            .withColumn("_task", task_id.cast("int"))
            .repartitionById(n_tasks, "_task")
            .drop("_task")
        )


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers to skip the default per-task sort, which runs even for a single partition.

    Spark only exposes this as a session setting. An existing value is preserved; otherwise the override stays in
    place until the last concurrent write finishes.
    """
    with _writes_lock:
        owns_setting = (
            spark in _active_writes or spark.conf.get(OPEN_FILES_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES)
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _writes_lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(OPEN_FILES_SETTING)
