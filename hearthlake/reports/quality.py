"""Data quality reports on the logs and the impact of the load's cleaning rules."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthlake.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    search_time,
    utc_day,
)
from hearthlake.operators.cleaning import (
    is_broker_search,
    is_broker_group_search,
    clean_searches,
    distinct_searches,
    records,
    search_id,
)
from hearthlake.operators.enrichment import add_place, explode_areas, explode_by_levels
from hearthlake.operators.filling import filled_bounds
from hearthlake.operators.hierarchy import traverse_ancestors
from hearthlake.operators.joins import join_lookup, join_matching_nulls, apply_join_hint
from hearthlake.operators.parsing import convert_records, explode_keys
from hearthlake.operators.places import resolve_hierarchy
from hearthlake.operators.quantiles import percentile, compute_cumulative_counts
from hearthlake.operators.sieve import build_bloom_filter
from hearthlake.reports import inputs
from hearthlake.schema import FIELD_TYPES, LOG_KEY_TYPES, SEARCH_FIELDS
from hearthlake.scratch import store
from hearthlake.sources import tables

# SQL predicate that matches empty values, by declared data type.
_IS_EMPTY = {
    "string": "value = ''",
    "array<bigint>": "array_size(value) = 0",
    "bigint": "false",
    "boolean": "false",
}


def search_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each search field in the uncleaned log: null, empty and exact distinct counts, and numeric min and max.

    Fields of the same type are profiled together, so each column is scanned once and values keep their type.
    """
    search_log = tables.search_log(spark, folder)

    def profile_fields(data_type: str) -> DataFrame:
        fields = [field for field in SEARCH_FIELDS if FIELD_TYPES[field] == data_type]
        numeric_expr = "value" if data_type == "bigint" else "bigint(NULL)"
        value_counts = (
            search_log.unpivot([], fields, "field", "value")
            .groupBy("field", "value")
            .count()
        )
        return value_counts.groupBy("field").agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(if(value IS NULL, count, 0)) AS n_null"),
            F.expr(f"sum(if({_IS_EMPTY[data_type]}, count, 0)) AS n_empty"),
            F.expr("count(value) AS n_distinct"),
            F.expr(f"min({numeric_expr}) AS min_value"),
            F.expr(f"max({numeric_expr}) AS max_value"),
        )

    all_fields = spark.tvf.explode(F.lit(list(SEARCH_FIELDS))).toDF("field")
    profiles = reduce(DataFrame.union, map(profile_fields, _IS_EMPTY))
    return all_fields.join(profiles, "field", "left").fillna(
        0, ["n_rows", "n_null", "n_empty", "n_distinct"]
    )


def raw_log_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines of each raw log file that a load would accept or reject, without writing anything.

    ``outcome`` is ``'record'`` or the rejection reason, and ``first_line_id`` points to an example.
    """
    return (
        convert_records(tables.read_log_lines(spark, folder, "raw_log_lines"))
        .groupBy("source_file", F.expr("coalesce(reason, 'record') AS outcome"))
        .agg(F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
        .withColumn(
            "share",
            F.col("n_lines") / F.sum("n_lines").over(Window.partitionBy("source_file")),
        )
    )


def log_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the top-level keys and value types observed in each JSON log file to detect schema drift.

    ``share`` is ``n_lines`` as a fraction of the file's lines that parse as a single JSON object. ``is_declared``
    distinguishes search fields from keys that the load ignores.
    """
    key_counts = store(
        explode_keys(tables.read_log_lines(spark, folder, "json_log_lines"))
        .groupBy("source_file", "json_key", "json_type")
        .agg(
            F.count("*").alias("n_lines"), F.count_if("opens_object").alias("n_opened")
        )
    ).rows
    file_totals = store(
        key_counts.groupBy("source_file").agg(F.sum("n_opened").alias("n_objects"))
    )
    return (
        join_lookup(
            key_counts.filter("json_key IS NOT NULL"),
            apply_join_hint(file_totals),
            ["source_file"],
        )
        .withColumn("share", F.expr("n_lines / n_objects"))
        .withColumn("is_declared", F.col("json_key").isin(*LOG_KEY_TYPES))
        .drop("n_opened", "n_objects")
    )


def duplicate_search_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that deduplication keeps and removes, by arrival day and reason.

    Each row is a search's first occurrence, a redelivered record, a reload by the original visitor, or an identical
    search by another visitor that is collapsed into the first. A record with a unique search hash is always a first
    occurrence, so only the remaining candidates are shuffled with all their fields and compared.
    """
    search_log = tables.search_log(spark, folder)
    fingerprinted = search_log.withColumn("fingerprint", F.xxhash64(*SEARCH_FIELDS))
    fingerprint_flags = fingerprinted.groupBy("fingerprint").agg(
        F.expr("min(record_id) < max(record_id) AS is_shared")
    )
    candidates, non_candidates = build_bloom_filter(
        fingerprint_flags.filter("is_shared"), ["fingerprint"]
    ).split(fingerprinted)
    distinct_candidates = store(
        candidates.groupBy(*search_log.columns).agg(F.count("*").alias("n_copies"))
    ).rows
    duplicate_searches = store(
        distinct_searches(
            distinct_candidates,
            F.expr("min(struct(received_at, record_id, user_id)) AS first"),
            F.expr("min(record_id) < max(record_id) AS is_repeated"),
        ).filter("is_repeated")
    )
    role_expr = """CASE WHEN first IS NULL OR record_id = first.record_id THEN 'first'
                   WHEN user_id = first.user_id THEN 'reloaded'
                   ELSE 'collapsed' END AS role"""
    joined = join_matching_nulls(
        distinct_candidates, apply_join_hint(duplicate_searches), SEARCH_FIELDS, "left"
    )
    return (
        joined.selectExpr("record_id", "received_at", role_expr, "n_copies")
        .union(non_candidates.selectExpr("record_id", "received_at", "'first'", "1L"))
        .groupBy("record_id", utc_day("received_at").alias("received_day"), "role")
        .agg(F.sum("n_copies").alias("n_copies"))
        .groupBy("received_day")
        .agg(
            F.expr("sum(n_copies) AS n_rows"),
            F.expr("count_if(role = 'first') AS n_first"),
            F.expr("sum(n_copies - 1) AS n_redelivered"),
            F.expr("count_if(role = 'reloaded') AS n_reloaded"),
            F.expr("count_if(role = 'collapsed') AS n_collapsed"),
        )
    )


def unresolved_area_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report searched area ids that do not resolve to a country, with the demand affected so fixes can be ranked.

    ``cause`` is null_id, unknown (not in the geography), orphan or cycle. ``n_mentions`` counts occurrences of the id
    in the area lists of clean searches, and ``n_searches`` the distinct searches that contain it.
    """
    return (
        add_place(
            explode_areas(inputs.searches(spark, folder)),
            traverse_ancestors(tables.geography(spark, folder)),
            "status",
        )
        .filter("status IS DISTINCT FROM 'ok'")
        .groupBy(
            "areaid",
            F.expr(
                "if(areaid IS NULL, 'null_id', coalesce(status, 'unknown')) AS cause"
            ),
        )
        .agg(
            F.count("*").alias("n_mentions"),
            F.count_distinct("search_id").alias("n_searches"),
        )
    )


def broker_traffic_share(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct searches removed by each of the two broker filters, per country and listing type.

    A search matching both counts as a single-broker search. ``broker_share`` is the fraction removed by either filter.
    """
    traffic_type = (
        F.when(is_broker_search(), "broker")
        .when(is_broker_group_search(), "group")
        .otherwise("private")
    )
    searches = distinct_searches(tables.search_log(spark, folder), search_id()).select(
        "search_id", "areaids", "listingtype", traffic_type.alias("made_by")
    )
    count_exprs = (
        F.expr(f"count_if(made_by = '{label}') AS n_{label}")
        for label in ("broker", "group", "private")
    )
    return (
        explode_by_levels(
            searches, resolve_hierarchy(tables.geography(spark, folder)), "country"
        )
        .groupBy("country", "listingtype")
        .agg(F.count("*").alias("n_searches"), *count_exprs)
        .withColumn("broker_share", F.expr("(n_broker + n_group) / n_searches"))
    )


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report arrival delays of dated records per search day, to show when a day can be considered complete.

    Counts the records that arrived early, over an hour late and over a day late. ``p99_delay`` and ``max_delay`` are
    exact and in seconds.
    """
    delays = records(
        tables.search_log(spark, folder),
        "received_at",
        search_time().alias("searched_at"),
    ).select(
        utc_day("searched_at").alias("search_day"),
        F.expr("unix_seconds(received_at) - unix_seconds(searched_at) AS delay"),
    )
    return (
        compute_cumulative_counts(delays, ["search_day"], "delay")
        .filter("search_day IS NOT NULL")
        .groupBy("search_day")
        .agg(
            F.expr("sum(count) AS n_records"),
            F.expr("sum(if(delay < 0, count, 0)) AS n_early"),
            F.expr(f"sum(if(delay > {SECONDS_PER_HOUR}, count, 0)) AS n_over_hour"),
            F.expr(f"sum(if(delay > {SECONDS_PER_DAY}, count, 0)) AS n_over_day"),
            percentile("delay", 99).alias("p99_delay"),
            F.expr("max(delay) AS max_delay"),
        )
    )


def fill_impact_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stated, filled and remaining null values in clean searches, per listing type and bound.

    Compare ``mean_stated`` with ``mean_after`` to see how much filling biases the mean.
    """
    fill_exprs = filled_bounds()
    searches = clean_searches(tables.search_log(spark, folder)).withColumns(
        {f"{bound}_filled": fill_expr for bound, fill_expr in fill_exprs.items()}
    )
    # Sum 64-bit values as decimals to avoid overflow and rounding.
    impact_structs = ", ".join(
        f"""struct('{bound}' AS field,
                   count({bound}) AS n_stated,
                   count({bound}_filled) - count({bound}) AS n_filled,
                   count(*) - count({bound}_filled) AS n_left_null,
                   try_divide(double(sum({bound}::decimal(20))), count({bound})) AS mean_stated,
                   try_divide(double(sum({bound}_filled::decimal(20))), count({bound}_filled)) AS mean_after)"""
        for bound in fill_exprs
    )
    impacts_by_type = searches.groupBy("listingtype").agg(
        F.expr(f"array({impact_structs}) AS impacts")
    )
    return impacts_by_type.selectExpr("listingtype", "inline(impacts)")
