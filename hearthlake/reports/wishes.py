"""Search preference reports: budgets, living areas and amenities."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthlake.operators.cleaning import clean_searches, is_sale_or_rent
from hearthlake.operators.filling import filled_bounds
from hearthlake.operators.quantiles import median, percentile, compute_cumulative_counts
from hearthlake.reports import inputs
from hearthlake.schema import AMENITIES, LISTING_TYPES
from hearthlake.sources import tables

BUDGET_PERCENTILES = (25, 50, 75, 90)

# Grid points are the first N multiples of each step size.
PRICE_STEPS = {"sale": 50_000, "rent": 200}
PRICE_POINTS = 20
LIVING_AREA_STEP, LIVING_AREA_POINTS = 25, 10


def budget_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact budget percentiles by country, listing type and category.

    A budget is an explicit, positive upper price bound in a clean search. Imputed bounds are excluded because they
    would dominate the result. Each percentile is an observed price, with no interpolation.
    """
    group_keys = ["country", "listingtype", "category"]
    budgets_df = inputs.read_searches_by_country(
        spark, folder, "listingtype", "category", "pricehigh"
    )
    cumulative_df = compute_cumulative_counts(
        budgets_df.filter(is_sale_or_rent()).filter("pricehigh > 0"),
        group_keys,
        "pricehigh",
    )
    percentile_cols = (
        percentile("pricehigh", percent).alias(f"p{percent}")
        for percent in BUDGET_PERCENTILES
    )
    return cumulative_df.groupBy(*group_keys).agg(
        F.sum("count").alias("n_searches"), *percentile_cols
    )


def price_size_demand_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Count the clean searches that match each (price, living area) grid point, by country and listing type.

    Missing bounds are imputed. Searches are pre-aggregated by the grid ranges they cover, so only distinct
    combinations of ranges are exploded.
    """
    bound_cols = (
        filled_col.alias(bound) for bound, filled_col in filled_bounds().items()
    )
    step_cases_sql = " ".join(
        f"WHEN '{listing_type}' THEN {step}L"
        for listing_type, step in PRICE_STEPS.items()
    )

    def build_grid_range_exprs(prefix: str, step: str, n_points: int) -> list[str]:
        """Return SQL expressions for the first and last grid index within a pair of low/high bounds."""
        return [
            f"(greatest({prefix}low, 1) - 1) div {step} + 1 AS {prefix}_from",
            f"least({prefix}high div {step}, {n_points}) AS {prefix}_to",
        ]

    grid_ranges_df = (
        inputs.read_searches_by_country(spark, folder, "listingtype", *bound_cols)
        .filter(is_sale_or_rent())
        .withColumn("price_step", F.expr(f"CASE listingtype {step_cases_sql} END"))
        .selectExpr(
            "country",
            "listingtype",
            "price_step",
            *build_grid_range_exprs("price", "price_step", PRICE_POINTS),
            *build_grid_range_exprs(
                "livingarea", str(LIVING_AREA_STEP), LIVING_AREA_POINTS
            ),
        )
        .filter("price_from <= price_to AND livingarea_from <= livingarea_to")
    )
    return (
        grid_ranges_df.groupBy(*grid_ranges_df.columns)
        .count()
        .withColumn("price_point", F.expr("explode(sequence(price_from, price_to))"))
        .withColumn(
            "livingarea_point",
            F.expr("explode(sequence(livingarea_from, livingarea_to))"),
        )
        .groupBy(
            "country",
            "listingtype",
            F.expr("price_point * price_step AS price"),
            F.expr(f"livingarea_point * {LIVING_AREA_STEP} AS livingarea"),
        )
        .agg(F.sum("count").alias("n_searches"))
    )


def price_to_rent_by_municipality(
    spark: SparkSession, folder: str, min_searches: int = 5
) -> DataFrame:
    """Compute residential sale and rent budgets per square metre, and their ratio, by municipality.

    A clean search's rate is its explicit maximum price divided by its explicit minimum living area. ``sale_rate`` and
    ``rent_rate`` are exact medians, each requiring at least ``min_searches`` searches.
    """
    rates_df = (
        inputs.read_searches_by_municipality(
            spark, folder, "listingtype", "category", "pricehigh", "livingarealow"
        )
        .filter(is_sale_or_rent())
        .filter("category = 'residential' AND pricehigh > 0 AND livingarealow > 0")
        .withColumn("rate", F.expr("pricehigh / livingarealow"))
    )
    group_keys = ["municipality_id", "listingtype"]
    cumulative_df = compute_cumulative_counts(rates_df, group_keys, "rate")
    medians_df = cumulative_df.groupBy(*group_keys).agg(
        F.sum("count").alias("n"), median("rate").alias("rate")
    )
    count_cols = (
        F.expr(f"max(if(listingtype = '{listing_type}', n, NULL)) AS n_{listing_type}")
        for listing_type in LISTING_TYPES
    )
    median_cols = (
        F.expr(
            f"max(if(listingtype = '{listing_type}', rate, NULL)) AS {listing_type}_rate"
        )
        for listing_type in LISTING_TYPES
    )
    return (
        medians_df.groupBy("municipality_id")
        .agg(*count_cols, *median_cols)
        .filter(f"n_sale >= {min_searches} AND n_rent >= {min_searches}")
        .withColumn("price_to_rent", F.expr("sale_rate / rent_rate"))
    )


def amenity_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Count the clean searches in which each amenity flag is true, false or null, by country and listing type."""
    counts_sql = ", ".join(
        f"""struct('{flag}' AS amenity, count_if({flag}) AS n_true, count_if(NOT {flag}) AS n_false,
                   count_if({flag} IS NULL) AS n_unset, count_if({flag}) / count(*) AS share_wanted)"""
        for flag in AMENITIES
    )
    return (
        inputs.read_searches_by_country(spark, folder, "listingtype", *AMENITIES)
        .filter(is_sale_or_rent())
        .groupBy("country", "listingtype")
        .agg(F.expr(f"array({counts_sql}) AS counts"))
        .selectExpr("country", "listingtype", "inline(counts)")
    )


def amenity_bundles(
    spark: SparkSession, folder: str, min_percent: int = 1
) -> DataFrame:
    """Find frequent itemsets of two or more requested amenities for each listing type.

    ``min_percent`` is the minimum support, as a percentage of the listing type's clean searches. Each search's
    amenities are encoded as a bitmask, and searches are pre-aggregated by mask before exploding into subsets.
    """
    amenity_bits = {
        flag: 1 << position for position, flag in enumerate(sorted(AMENITIES))
    }
    bitmask_sql = " + ".join(
        f"if({flag}, {bit}, 0)" for flag, bit in amenity_bits.items()
    )
    amenity_names_sql = ", ".join(
        f"if(subset & {bit} > 0, '{flag}', NULL)" for flag, bit in amenity_bits.items()
    )
    return (
        clean_searches(tables.search_log(spark, folder))
        .filter(is_sale_or_rent())
        .groupBy("listingtype", F.expr(f"{bitmask_sql} AS wanted"))
        .count()
        .withColumn("subset", F.expr("explode(sequence(0, wanted))"))
        .filter("subset & wanted = subset")
        .groupBy("listingtype", "subset")
        .agg(F.sum("count").alias("n_searches"))
        # Every search contains the empty subset, so the maximum count is the total.
        .withColumn(
            "n_all", F.max("n_searches").over(Window.partitionBy("listingtype"))
        )
        .filter(f"bit_count(subset) >= 2 AND n_searches * 100 >= n_all * {min_percent}")
        .selectExpr(
            "listingtype",
            f"concat_ws(',', {amenity_names_sql}) AS bundle",
            "bit_count(subset) AS n_flags",
            "n_searches",
            "n_searches / n_all AS support",
        )
    )
