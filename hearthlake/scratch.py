"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates the lineage of an iterative job and survives executor loss. Unlike a cached
DataFrame, it also has a measured size that can be used to decide whether to broadcast it.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hearthlake.errors import SetupError
from hearthlake.files import Location, ManagedFolder
from hearthlake.functions.sizes import estimate_row_bytes

_application_folders: dict[tuple[str, str], ManagedFolder] = {}
_scope_folder: ContextVar[ManagedFolder | None] = ContextVar(
    "scope_folder", default=None
)


@dataclass(frozen=True)
class MaterializedTable:
    """An intermediate table with its estimated in-memory size and the metrics collected during the write."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    measures: dict[str, Any]
    folder: ManagedFolder

    def in_session(self, spark: SparkSession) -> MaterializedTable:
        """Return this table bound to another session, so queries use that session's configuration."""
        return replace(
            self, rows=spark.read.schema(self.rows.schema).parquet(self.folder.path)
        )

    def discard(self) -> None:
        """Delete the table's files. No pending computation may depend on them."""
        self.folder.remove()


def store(df: DataFrame, **metrics: Column) -> MaterializedTable:
    """Materialize ``df`` in the shared folder, computing the aggregates in ``metrics`` in the same pass."""
    folder = scratch_folder(df.sparkSession, "table")
    observed_df, observation = observe_metrics(
        df, n_bytes=F.sum(estimate_row_bytes(df.schema)), **metrics
    )
    observed_df.write.parquet(folder.path)
    metric_values = observation.get
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(folder.path)
    return MaterializedTable(
        materialized_df,
        metric_values.pop("n_rows"),
        metric_values.pop("n_bytes") or 0,
        metric_values,
        folder,
    )


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects ``n_rows`` and the given metrics when ``df`` is written.

    Do not shuffle between this call and the write: only a job's final stage counts retried tasks exactly once.
    """
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return (
        df.observe(observation, F.expr("count(*) AS n_rows"), *metric_cols),
        observation,
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders and intermediate tables created inside the ``with`` block."""
    folder = scratch_folder(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Allocate a folder path accessible to all executors.

    The folder is deleted when the current scope exits, or at application exit if no scope is active.
    """
    return (_scope_folder.get() or application_folder(spark)).new_folder(prefix)


def output_folder(
    spark: SparkSession, output_path: str | None, prefix: str
) -> Location:
    """Return the location of ``output_path``, or a new scratch folder if no path is given."""
    return (
        Location(spark, output_path) if output_path else scratch_folder(spark, prefix)
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not runs_on_one_machine(spark):
        raise SetupError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="hearthlake-")).as_uri())
    return sc.getCheckpointDir()


def application_folder(spark: SparkSession) -> ManagedFolder:
    """Return this application's subfolder of the checkpoint folder, which is deleted at application exit."""
    checkpoint_dir = shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = Location(spark, checkpoint_dir).new_folder(
            "hearthlake"
        )
        _application_folders[cache_key].remove_at_exit()
    return _application_folders[cache_key]


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, where all tasks share the local filesystem."""
    return spark.sparkContext.master.startswith("local")
