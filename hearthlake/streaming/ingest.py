"""Streaming versions of the raw log conversion and the main load."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hearthlake.operators.hierarchy import TraversalResult
from hearthlake.operators.parsing import convert_literals
from hearthlake.plans.load import parse_log_lines
from hearthlake.plans.merge import merge_parsed_lines, require_mergeable
from hearthlake.sinks.converted_logs import ConvertedLogs
from hearthlake.sinks.lake import Lake
from hearthlake.streaming.runner import start


def start_conversion_stream(
    raw_lines_df: DataFrame, logs: ConvertedLogs, trigger: dict | None = None
) -> StreamingQuery:
    """Convert a stream of ``source_file`` and ``line`` rows to JSON lines, quarantining unparseable lines."""
    return start(
        convert_literals(raw_lines_df), logs.root, logs.write_batch, trigger=trigger
    )


def start_load_stream(
    lines_df: DataFrame,
    places: TraversalResult,
    lake: Lake,
    trigger: dict | None = None,
    raw: bool = False,
) -> StreamingQuery:
    """Merge each micro-batch of ``source_file`` and ``line`` rows, JSON or ``raw``, into a new or mergeable lake.

    The stream is stateless. It deduplicates against the lake's seen searches, so it can alternate with batch merges
    and with the stream for the other format, each of which tracks its own progress.
    """
    require_mergeable(lake)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stable for the lifetime of a checkpoint, and batch IDs are unique within that checkpoint.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        merge_parsed_lines(
            parse_log_lines(batch_df, raw),
            places,
            lake,
            f"{'raw' if raw else 'json'}-{query_id}-{batch_id}",
        )

    return start(
        lines_df,
        lake.root / "raw_stream" if raw else lake.root,
        merge_batch,
        trigger=trigger,
    )
