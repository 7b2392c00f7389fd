"""Approximate reports with bounded error and memory use, and a weighted stratified sample."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthlake.functions.ids import distinct_ids
from hearthlake.functions.times import utc_day
from hearthlake.operators.cleaning import (
    clean_searches,
    drop_brokers,
    is_sale_or_rent,
    visitor_rows,
)
from hearthlake.operators.enrichment import explode_log_by_country
from hearthlake.operators.frequent import find_frequent_rows
from hearthlake.operators.places import resolve_hierarchy
from hearthlake.scratch import output_folder
from hearthlake.sinks.dataset import Dataset
from hearthlake.sources import tables

# 2^14 HyperLogLog registers: at most 16 kB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14
REACH_DAYS = 28

# The KLL sketch is exact up to this many values. Above that, ranks have a standard error of about 0.1%.
QUANTILE_SKETCH_SIZE = 1024


def approx_visitor_reach(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct visitors per country for each day and its trailing 28-day window.

    Writes one sketch per country and day to ``visitor_sketches/``. These can be merged to cover any longer period.
    """
    schema = "country string, received_day date, visitors binary"
    sketches = Dataset(
        output_folder(spark, output, "reach") / "visitor_sketches", schema
    )
    visits = visitor_rows(tables.search_log(spark, folder)).select(
        "user_id", utc_day("received_at").alias("received_day"), "areaids"
    )
    sketches.write(
        explode_log_by_country(
            visits, resolve_hierarchy(tables.geography(spark, folder))
        )
        .groupBy("country", "received_day")
        .agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("visitors"))
    )
    return trailing_reach(sketches.read())


def trailing_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 28-day distinct visitors from stored daily sketches."""
    trailing_window = (
        Window.partitionBy("country")
        .orderBy(F.unix_date("received_day"))
        .rangeBetween(1 - REACH_DAYS, 0)
    )
    return sketches.select(
        "country",
        "received_day",
        F.hll_sketch_estimate("visitors").alias("visitors_day"),
        F.hll_sketch_estimate(F.hll_union_agg("visitors").over(trailing_window)).alias(
            "visitors_28d"
        ),
    )


def approx_area_budget_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate budget quantiles (``p10``, ``p50``, ``p90``) of clean searches per area and listing type.

    Each quantile is an observed, positive ``pricehigh`` value with approximately the target rank; ``n_searches`` is
    exact. The sketch stores 64-bit integers, so even the largest prices lose no precision.
    """
    sketch = f"kll_sketch_agg_bigint(pricehigh, {QUANTILE_SKETCH_SIZE})"
    quantiles = F.expr(
        f"kll_sketch_get_quantile_bigint({sketch}, array(0.1D, 0.5D, 0.9D))"
    )
    return (
        clean_searches(tables.search_log(spark, folder))
        .filter(is_sale_or_rent())
        .filter("pricehigh > 0")
        .select(
            F.explode(distinct_ids("areaids")).alias("areaid"),
            "listingtype",
            "pricehigh",
        )
        .groupBy("areaid", "listingtype")
        .agg(F.count("*").alias("n_searches"), quantiles.alias("budgets"))
        .selectExpr(
            "* EXCEPT (budgets)",
            "budgets[0] AS p10",
            "budgets[1] AS p50",
            "budgets[2] AS p90",
        )
    )


def approx_frequent_searches(
    spark: SparkSession,
    folder: str,
    min_share: float = 0.002,
    max_error: float = 0.0005,
) -> DataFrame:
    """Find the heavy-hitter combinations of area, listing type and category in raw traffic, as caching candidates.

    Every combination with at least ``min_share`` of all mentions is returned. ``est_mentions`` undercounts by at most
    ``max_error`` times the total number of mentions.
    """
    mentions = tables.search_log(spark, folder).select(
        F.explode(distinct_ids("areaids")).alias("areaid"), "listingtype", "category"
    )
    return find_frequent_rows(mentions, min_share, max_error).withColumnRenamed(
        "estimate", "est_mentions"
    )


def sample_searches_by_country(
    spark: SparkSession, folder: str, size: int = 100, seed: int = 42
) -> DataFrame:
    """Draw a stratified random sample of up to ``size`` private records per country, with sampling weights.

    Records are ranked by a seeded hash, so the sample does not depend on row order, duplicates or partitioning.
    """
    private_rows = drop_brokers(tables.search_log(spark, folder)).select(
        "record_id", "date", "listingtype", "areaids"
    )
    population = explode_log_by_country(
        private_rows, resolve_hierarchy(tables.geography(spark, folder))
    ).distinct()
    sample_window = Window.partitionBy("country").orderBy(
        F.xxhash64(F.lit(seed), "country", "record_id"), "record_id"
    )
    sample = population.withColumn("lot", F.row_number().over(sample_window)).filter(
        F.col("lot") <= size
    )
    population_sizes = population.groupBy("country").agg(
        F.count("*").alias("n_population")
    )
    return sample.join(population_sizes, "country").selectExpr(
        "* EXCEPT (lot)", f"n_population / least(n_population, {size}) AS weight"
    )
