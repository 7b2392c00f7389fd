"""Tables maintained incrementally from a stream of search-log rows.

Late records are always counted, and redelivered records are never counted twice. Each class represents a stored table;
``follow`` starts the streaming query that maintains it. For additive updates, the batch ID is committed as the table
version so that replayed batches can be detected and skipped.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthlake.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    period_number,
    search_time,
)
from hearthlake.operators import sessions
from hearthlake.operators.cleaning import drop_brokers
from hearthlake.operators.enrichment import explode_by_levels
from hearthlake.operators.filling import FILLED_BOUNDS, fill_bounds
from hearthlake.operators.hierarchy import TraversalResult
from hearthlake.operators.joins import join_lookup, apply_join_hint
from hearthlake.schema import build_ddl
from hearthlake.scratch import store
from hearthlake.sinks.keyed_table import DELETED, KeyedTable
from hearthlake.streaming.runner import start, start_deduplicated_stream

_VISITOR_PARTITIONS = 16


def _time_bucket_sql(timestamp_col: str, bucket_seconds: int) -> str:
    return f"floor(unix_seconds({timestamp_col}) / {bucket_seconds})"


class HourlyDemand(KeyedTable):
    """Counts of non-broker records by event hour, country and listing type."""

    KEYS = ("hour_start", "country", "listingtype")
    _WEEK = _time_bucket_sql("hour_start", 7 * SECONDS_PER_DAY)

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "hour_start timestamp, country string, listingtype string, n_records bigint"
        )
        super().__init__(spark, path, schema, self.KEYS, self._WEEK)

    def follow(
        self, log_df: DataFrame, places: TraversalResult, trigger: dict | None = None
    ) -> StreamingQuery:
        """Add each batch's new records to the stored counts, and upsert the hours that change."""

        def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
            if self.version() == batch_id:
                return
            affected_weeks = set(
                batch_df.selectExpr(f"collect_set({self._WEEK})").first()[0]
            )
            totals_df = (
                explode_by_levels(batch_df.drop("n_copies"), places, "country")
                .selectExpr(*self.KEYS, "1L AS n_records", "true AS is_new")
                .unionByName(
                    self.read(lambda week: week in affected_weeks),
                    allowMissingColumns=True,
                )
                .groupBy(*self.KEYS)
                .agg(
                    F.sum("n_records").alias("n_records"),
                    F.bool_or("is_new").alias("has_changed"),
                )
            )
            self.upsert(totals_df.filter("has_changed").drop("has_changed"), batch_id)

        hour_start = F.timestamp_seconds(
            period_number(search_time(), SECONDS_PER_HOUR) * SECONDS_PER_HOUR
        ).alias("hour_start")
        records_df = drop_brokers(log_df).select(
            "record_id", hour_start, "listingtype", "areaids"
        )
        return start_deduplicated_stream(
            records_df.filter("hour_start IS NOT NULL"),
            self.root,
            upsert_counts,
            trigger,
        )


class LatestSearches(KeyedTable):
    """Each visitor's latest search by event time, with missing bounds filled."""

    FIELDS = ("listingtype", "category", *FILLED_BOUNDS)

    def __init__(self, spark: SparkSession, path: str):
        schema = f"user_id bigint, record_id bigint, searched_at timestamp, {build_ddl(self.FIELDS)}"
        super().__init__(
            spark,
            path,
            schema,
            ["user_id"],
            f"pmod(xxhash64(user_id), {_VISITOR_PARTITIONS})",
        )

    def follow(self, log_df: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Upsert each batch's visitors. Duplicates and replays do not affect ``max``, so state is one row per visitor."""
        latest_df = (
            fill_bounds(sessions.get_timestamped_visits(log_df))
            .groupBy("user_id")
            .agg(
                F.max(F.struct("searched_at", "record_id", *self.FIELDS)).alias(
                    "latest"
                )
            )
            .select("user_id", "latest.*")
        )
        return start(
            latest_df,
            self.root,
            lambda batch_df, _batch_id: self.upsert(batch_df),
            "update",
            trigger,
        )


class Sessions(KeyedTable):
    """All visitor sessions, including open ones, partitioned by end date."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "user_id bigint, started_at timestamp, ended_at timestamp, n_records bigint"
        )
        super().__init__(
            spark,
            path,
            schema,
            ["user_id", "started_at", "ended_at"],
            _time_bucket_sql("ended_at", SECONDS_PER_DAY),
        )

    def follow(self, log_df: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Merge each batch's new records into the stored sessions, extending or combining sessions as needed."""
        visits_df = sessions.get_timestamped_visits(log_df).select(
            "record_id", "user_id", "searched_at"
        )
        return start_deduplicated_stream(visits_df, self.root, self._absorb, trigger)

    def _absorb(self, visits_df: DataFrame, batch_id: int) -> None:
        """Upsert the sessions that contain new records, replacing the stored sessions merged into them."""
        if self.version() == batch_id:
            return
        new_spans = store(
            sessions.build_activity_spans(visits_df).drop("slot"),
            earliest=F.unix_seconds(F.min("started_at")),
        )
        if not new_spans.n_rows:
            return
        cutoff = new_spans.measures["earliest"] - sessions.SESSION_GAP_SECONDS
        candidates_df = self.read(lambda day: day >= cutoff // SECONDS_PER_DAY).filter(
            f"ended_at >= timestamp_seconds({cutoff})"
        )
        existing_df = join_lookup(
            candidates_df,
            apply_join_hint(new_spans).select("user_id"),
            ["user_id"],
            "semi",
        )
        spans_df = new_spans.rows.withColumn("is_new", F.lit(True)).unionByName(
            existing_df.withColumn("is_new", F.lit(False))
        )
        self.upsert(_compute_session_changes(spans_df), batch_id)


def _compute_session_changes(spans_df: DataFrame) -> DataFrame:
    """Return upserts for sessions with a new span, and tombstones for stored sessions whose key changed in the merge."""
    session_window = Window.partitionBy("user_id", "session_no").orderBy(
        F.desc("is_new")
    )
    unbounded_window = session_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    session_columns = {
        "first": F.min("started_at").over(unbounded_window),
        "last": F.max("ended_at").over(unbounded_window),
        "n_records": F.sum("n_records").over(unbounded_window),
        "has_changed": F.max("is_new").over(unbounded_window),
        DELETED: F.row_number().over(session_window) > 1,
    }
    is_superseded = "NOT is_new AND (started_at != first OR ended_at != last)"
    return (
        sessions.assign_session_numbers(spans_df)
        .withColumns(session_columns)
        .filter(f"has_changed AND (NOT {DELETED} OR {is_superseded})")
        .selectExpr(
            "user_id",
            f"if({DELETED}, started_at, first) AS started_at",
            f"if({DELETED}, ended_at, last) AS ended_at",
            "n_records",
            DELETED,
        )
    )
