"""Helpers for starting streaming queries whose micro-batches update stored tables.

Spark replays the last batch after an interruption, so every batch writer must be idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthlake.files import Location
from hearthlake.scratch import scratch_scope, store

# Process all available data, then stop. Pass {"processingTime": "1 minute"} instead to keep running.
AVAILABLE_NOW = {"availableNow": True}

# Duplicates and late records are handled however late they arrive, so state never expires and must stay off-heap.
# These defaults apply unless the session overrides them.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchWriter = Callable[[DataFrame, int], None]


def checkpoint_folder(output: Location) -> Location:
    """Return the checkpoint location (offsets and state) of the stream that writes to ``output``."""
    return output / "checkpoint"


def start(
    stream_df: DataFrame,
    output: Location,
    write_batch: BatchWriter,
    output_mode: str = "append",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run ``write_batch`` on each micro-batch, cleaning up its intermediate tables afterwards."""
    spark = stream_df.sparkSession

    def write_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            write_batch(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(write_with_cleanup).trigger(
        **(trigger or AVAILABLE_NOW)
    )
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    try:
        # A query copies the session config when it starts, so these can be unset afterwards.
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        return writer.start(
            outputMode=output_mode, checkpointLocation=checkpoint_folder(output).path
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_deduplicated_stream(
    stream_df: DataFrame,
    output: Location,
    write_batch: BatchWriter,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Apply ``deduplicate_stream`` and run ``write_batch`` on each micro-batch.

    Each batch is materialized first. This advances the state even if ``write_batch`` skips a replay, and lets it use
    the application's session: a stateful stream's session disables adaptive execution and cannot split a skewed key.
    """

    def materialize_and_write(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(store(batch_df).in_session(stream_df.sparkSession).rows, batch_id)

    return start(
        deduplicate_stream(stream_df), output, materialize_and_write, "update", trigger
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Return each micro-batch's distinct, previously unseen rows with their ``n_copies``. Requires update mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task; an aggregation combines them map-side first.
    In a stream, ``current_timestamp`` is the batch timestamp, so a row is new if its min and max timestamps match.
    """
    return (
        stream_df.withColumn("_batch", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(
            F.count("*").alias("n_copies"),
            (F.min("_batch") == F.max("_batch")).alias("_is_new"),
        )
        .filter("_is_new")
        .drop("_is_new")
    )
