"""Sessionize each visitor's searches by inactivity gap and pair consecutive searches within a session."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlake.functions.times import period_number, search_time
from hearthlake.operators.cleaning import records, visitor_rows
from hearthlake.operators.ordered import add_previous_non_null

# Maximum inactivity gap within a session, in seconds (inclusive).
SESSION_GAP_SECONDS = 1800


def get_timestamped_visits(log: DataFrame) -> DataFrame:
    """Return the visitor rows that have a valid date, parsed into ``searched_at``."""
    return (
        visitor_rows(log)
        .withColumn("searched_at", search_time())
        .filter("searched_at IS NOT NULL")
    )


def time_bucket() -> Column:
    """Return a time bucket as wide as the session gap, so a visitor's searches in one bucket always share a session."""
    return period_number("searched_at", SESSION_GAP_SECONDS).alias("slot")


def build_activity_spans(visits: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate records into one span per visitor and time bucket: ``started_at``, ``ended_at`` and ``n_records``."""
    return visits.groupBy("user_id", time_bucket()).agg(
        F.min("searched_at").alias("started_at"),
        F.max("searched_at").alias("ended_at"),
        F.count("*").alias("n_records"),
        *aggregates,
    )


def assign_session_numbers(spans: DataFrame) -> DataFrame:
    """Add ``session_no``, starting at 1 for each visitor. Spans may overlap.

    A window partition holds at most a few spans per time bucket, so its size is bounded by the time range rather than
    by a crawler's volume.
    """
    user_window = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    last_active_at = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_seconds = F.unix_seconds("started_at") - F.unix_seconds(last_active_at)
    is_new_session = F.when(gap_seconds <= SESSION_GAP_SECONDS, 0).otherwise(1)
    return (
        spans.withColumn("_opens", is_new_session)
        .withColumn("session_no", F.sum("_opens").over(user_window).cast("int"))
        .drop("_opens")
    )


def aggregate_sessions(sessionized_spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate spans that have a ``session_no`` into one row per session."""
    return sessionized_spans.groupBy("user_id", "session_no").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_records").alias("n_records"),
        *aggregates,
    )


def pair_consecutive_records(visits: DataFrame, *fields: str) -> DataFrame:
    """Return one row per pair of consecutive records in a session, with the previous one in the struct ``earlier``."""
    with_previous = add_previous_non_null(
        records(visits, "user_id", "searched_at", *fields),
        keys=["user_id"],
        order=["searched_at", "record_id"],
        value=F.struct("searched_at", *fields),
        name="earlier",
    )
    return with_previous.filter(
        f"unix_seconds(searched_at) - unix_seconds(earlier.searched_at) <= {SESSION_GAP_SECONDS}"
    )
