"""Visitor behaviour reports. One crawler can heavily skew the log, so no task processes all of a visitor's records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthlake.functions.times import SECONDS_PER_HOUR, period_number, utc_day
from hearthlake.operators import sessions
from hearthlake.operators.cleaning import (
    is_broker_traffic,
    records,
    visitor_records,
    visitor_rows,
)
from hearthlake.operators.enrichment import explode_log_by_country
from hearthlake.operators.joins import join_lookup, apply_join_hint
from hearthlake.operators.ordered import add_previous_non_null, add_running_sum
from hearthlake.operators.places import resolve_hierarchy
from hearthlake.schema import BOUNDS, CLEAN_FIELDS
from hearthlake.scratch import store
from hearthlake.sources import tables


def detect_crawlers(
    spark: SparkSession, folder: str, min_days: int = 60, min_peak: int = 20
) -> DataFrame:
    """Detect likely crawlers that the broker filters miss, based on active days and peak search rate.

    ``n_days`` counts the days on which a visitor's records arrived, and ``peak_hour`` is the maximum record count in
    any sliding 60-minute window. A visitor is flagged if either reaches its threshold. Pre-filtering on hourly counts
    excludes most visitors, so only the remaining candidates' records need sorting.
    """
    log_df = tables.search_log(spark, folder)
    candidates_df = apply_join_hint(
        store(
            _summarize_activity(log_df).filter(
                f"n_days >= {min_days} OR peak_limit >= {min_peak}"
            )
        )
    )
    arrivals_df = visitor_records(log_df, F.unix_micros("received_at").alias("instant"))
    return (
        _compute_hourly_peaks(
            join_lookup(arrivals_df, candidates_df, ["user_id"], "semi")
        )
        .join(candidates_df, "user_id")
        .filter(f"n_days >= {min_days} OR peak_hour >= {min_peak}")
        .select("user_id", "n_records", "n_days", "peak_hour")
    )


def unmarked_broker_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return records without a broker marker that arrived after a broker record from the same user.

    ``marked_record_id`` and ``brokerid`` come from the latest preceding broker record and are included as evidence.
    """
    log_df = tables.search_log(spark, folder)
    broker_users = store(
        log_df.filter(is_broker_traffic()).select("user_id").distinct()
    )
    records_df = records(
        log_df,
        "user_id",
        "received_at",
        "brokerid",
        is_broker_traffic().alias("is_marked"),
    )
    with_previous_marker_df = add_previous_non_null(
        join_lookup(records_df, apply_join_hint(broker_users), ["user_id"], "semi"),
        keys=["user_id"],
        order=["received_at", "record_id"],
        value=F.expr("if(is_marked, struct(record_id, brokerid), NULL)"),
        name="mark",
    )
    return with_previous_marker_df.filter(
        "NOT is_marked AND mark IS NOT NULL"
    ).selectExpr(
        "record_id", "user_id", "mark.record_id AS marked_record_id", "mark.brokerid"
    )


def cross_country_interest(spark: SparkSession, folder: str) -> DataFrame:
    """Count visitors and records by main country and searched country.

    ``main_country`` is the country with the most records for a visitor, with ties broken alphabetically. ``share`` is
    the fraction of that country's visitors who have a record in ``searched_country``.
    """
    visits_df = visitor_rows(tables.search_log(spark, folder)).select(
        "record_id", "user_id", "areaids"
    )
    country_rank_window = Window.partitionBy("user_id").orderBy(
        F.desc("count"), "country"
    )
    return (
        explode_log_by_country(
            visits_df, resolve_hierarchy(tables.geography(spark, folder))
        )
        .distinct()
        .groupBy("user_id", "country")
        .count()
        .withColumn("main_country", F.first("country").over(country_rank_window))
        .groupBy("main_country", F.col("country").alias("searched_country"))
        .agg(F.count("*").alias("n_visitors"), F.sum("count").alias("n_records"))
        # Every visitor searches in their main country, so the maximum count is the total.
        .withColumn(
            "share",
            F.col("n_visitors")
            / F.max("n_visitors").over(Window.partitionBy("main_country")),
        )
    )


def search_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each visitor's timestamped records, starting a new session after a gap of more than 30 minutes.

    Return one row per session with its per-visitor number, first and last timestamp and listing type, record count and
    distinct area count. Records are pre-aggregated into 30-minute spans before the per-visitor sort.
    """
    timestamped_df = sessions.get_timestamped_visits(tables.search_log(spark, folder))
    visits_df = store(
        records(timestamped_df, "user_id", "searched_at", "listingtype", "areaids")
    ).rows
    boundary_sql = "struct(searched_at, record_id, listingtype)"
    spans_df = sessions.build_activity_spans(
        visits_df,
        F.expr(f"min({boundary_sql}) AS first"),
        F.expr(f"max({boundary_sql}) AS last"),
    )
    sessionized_spans = store(sessions.assign_session_numbers(spans_df))
    session_lookup_df = apply_join_hint(sessionized_spans).select(
        "user_id", "slot", "session_no"
    )
    area_ids_df = visits_df.select("user_id", sessions.time_bucket(), "areaids")
    area_counts_df = (
        join_lookup(area_ids_df, session_lookup_df, ["user_id", "slot"])
        .selectExpr("user_id", "session_no", "explode_outer(areaids) AS areaid")
        .groupBy("user_id", "session_no")
        .agg(F.count_distinct("areaid").alias("n_areas"))
    )
    sessions_df = sessions.aggregate_sessions(
        sessionized_spans.rows,
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    return sessions_df.join(area_counts_df, ["user_id", "session_no"]).selectExpr(
        "* EXCEPT (first, last)",
        "first.listingtype AS first_listingtype",
        "last.listingtype AS last_listingtype",
    )


def search_refinements(spark: SparkSession, folder: str) -> DataFrame:
    """Count filter changes between consecutive records in a session.

    For each ``field`` and ``refinement`` (set, cleared, raised, lowered, or changed for non-numeric fields),
    ``n_steps`` counts the matching record pairs and ``share`` is their fraction of all pairs.
    """
    fields = [field for field in CLEAN_FIELDS if field != "date"]

    def build_refinement_conditions(field: str) -> dict[str, str]:
        previous_field = f"earlier.{field}"
        comparisons = (
            {"raised": ">", "lowered": "<"} if field in BOUNDS else {"changed": "!="}
        )
        return {
            "set": f"{previous_field} IS NULL AND {field} IS NOT NULL",
            "cleared": f"{previous_field} IS NOT NULL AND {field} IS NULL",
            **{
                name: f"{field} {comparison} {previous_field}"
                for name, comparison in comparisons.items()
            },
        }

    counts_sql = ", ".join(
        f"struct('{field}' AS field, '{name}' AS refinement, count_if({condition}) AS n_steps)"
        for field in fields
        for name, condition in build_refinement_conditions(field).items()
    )
    return (
        sessions.pair_consecutive_records(
            sessions.get_timestamped_visits(tables.search_log(spark, folder)), *fields
        )
        .selectExpr(f"array({counts_sql}) AS counts", "count(*) AS n_all")
        .selectExpr("inline(counts)", "n_all")
        .filter("n_steps > 0")
        .selectExpr("field", "refinement", "n_steps", "n_steps / n_all AS share")
    )


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly cohort retention: how many visitors first seen in a week are active ``weeks_later``.

    Weeks start on Monday and are based on the search date. ``retention`` is ``n_visitors`` divided by the cohort size.
    """
    week = F.trunc(utc_day("searched_at"), "week").alias("week")
    return (
        sessions.get_timestamped_visits(tables.search_log(spark, folder))
        .select("user_id", week)
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) div 7) AS weeks_later"),
        )
        .agg(F.count("*").alias("n_visitors"))
        # The whole cohort is active in its first week, so the maximum count is the cohort size.
        .withColumn(
            "retention",
            F.col("n_visitors")
            / F.max("n_visitors").over(Window.partitionBy("cohort_week")),
        )
    )


def _summarize_activity(log_df: DataFrame) -> DataFrame:
    """Compute ``n_records``, ``n_days`` and ``peak_limit`` for each visitor.

    ``peak_limit`` is an upper bound on the hourly peak, since a sliding one-hour window spans at most two clock hours.
    """
    hour_window = Window.partitionBy("user_id").orderBy("hour")
    day = F.floor(F.col("hour") / 24)
    return (
        visitor_records(
            log_df, period_number("received_at", SECONDS_PER_HOUR).alias("hour")
        )
        .groupBy("user_id", "hour")
        .count()
        .withColumn("in_two_hours", F.sum("count").over(hour_window.rangeBetween(0, 1)))
        .withColumn("opens_day", ~day.eqNullSafe(F.lag(day).over(hour_window)))
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("n_records"),
            F.count_if("opens_day").alias("n_days"),
            F.max("in_two_hours").alias("peak_limit"),
        )
    )


def _compute_hourly_peaks(arrivals_df: DataFrame) -> DataFrame:
    """Compute each visitor's ``peak_hour`` as the maximum of a running sum: +1 on arrival and -1 an hour later."""
    deltas_df = (
        arrivals_df.selectExpr(
            "user_id",
            f"stack(2, instant, 1, instant + {SECONDS_PER_HOUR * 1_000_000}, -1) AS (instant, change)",
        )
        .groupBy("user_id", "instant")
        .agg(F.sum("change").alias("change"))
    )
    running_counts_df = add_running_sum(deltas_df, ["user_id"], ["instant"], "change")
    return running_counts_df.groupBy("user_id").agg(F.max("running").alias("peak_hour"))
