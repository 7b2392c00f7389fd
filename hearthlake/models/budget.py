"""Estimate a realistic maximum price for searches that lack one.

The log price is a linear function of the search's filters plus a location premium. A place's premium is the mean
residual of its searches, shrunk towards the enclosing place's premium when the sample is small.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.functions.times import received_before
from hearthlake.models import TRAINING_END
from hearthlake.operators.cleaning import is_sale_or_rent, private_records
from hearthlake.operators.enrichment import add_place, explode_areas
from hearthlake.operators.filling import PRICE_DEFAULTS
from hearthlake.operators.hierarchy import (
    TraversalResult,
    traverse_ancestors,
    root_value,
)
from hearthlake.operators.joins import join_lookup, apply_join_hint
from hearthlake.operators.places import nearest_ancestor_value
from hearthlake.schema import AMENITIES, CATEGORIES
from hearthlake.scratch import MaterializedTable, store
from hearthlake.sources import tables

# Prior strength: at this many searches, a place's own data and its enclosing place's premium have equal weight.
PRIOR_SEARCHES = 30
REGULARISATION = 0.001

# Sizes outside these ranges are placeholders or typos, and are treated as missing.
PLAUSIBLE_SIZES = {
    "livingarealow": (10, 2000),
    "livingareahigh": (10, 2000),
    "roomslow": (1, 30),
    "roomshigh": (1, 30),
}

_LEVELS = {
    "root_id": root_value("geographyid"),
    "region_id": nearest_ancestor_value("region"),
    "town_id": nearest_ancestor_value("municipality"),
}


def estimate_missing_budget(
    spark: SparkSession, folder: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Estimate ``pricehigh`` for the private sale and rent records that lack one or follow the training period."""
    is_training = F.expr("pricehigh > 0") & received_before(training_end)
    searches = store(
        private_records(
            tables.search_log(spark, folder).filter(is_sale_or_rent()),
            F.when(is_training, F.log("pricehigh")).alias("label"),
            *(
                "listingtype",
                "pricehigh",
                "areaids",
                "category",
                *PLAUSIBLE_SIZES,
                *AMENITIES,
            ),
        ),
        lowest=F.min("label"),
        highest=F.max("label"),
    )
    min_label = searches.measures["lowest"]
    max_label = searches.measures["highest"]
    output_cols = ["record_id", "listingtype", "pricehigh"]
    if min_label is None:
        defaults = F.create_map(
            *(
                F.lit(part)
                for entry in PRICE_DEFAULTS["pricehigh"].items()
                for part in entry
            )
        )
        return searches.rows.select(
            *output_cols,
            defaults[F.col("listingtype")].cast("double").alias("estimate"),
        )

    places = traverse_ancestors(tables.geography(spark, folder), **_LEVELS)
    scored = searches.rows.withColumn(
        "expected", _fit_regression(searches.rows.filter("label IS NOT NULL"))
    )
    residuals = _sum_residuals(scored.filter("label IS NOT NULL"), places)
    search_areas = explode_areas(
        scored.filter("label IS NULL").select(*output_cols, "expected", "areaids"),
        keep_empty=True,
    )
    clamped_log_price = F.least(
        F.greatest(F.col("expected") + F.avg("premium"), F.lit(min_label)),
        F.lit(max_label),
    )
    return (
        _add_premium(search_areas, places, residuals)
        .groupBy(*output_cols, "expected")
        .agg(F.exp(clamped_log_price).alias("estimate"))
        .drop("expected")
    )


def _feature_expressions() -> list[str]:
    """Return the features as SQL expressions. Only the first plausible size, the most informative one, is used."""
    features = [
        "listingtype = 'rent'",
        *(f"category = '{category}'" for category in CATEGORIES),
        *AMENITIES,
    ]
    features = [f"if({condition}, 1D, 0D)" for condition in features]
    no_earlier_size = "true"
    for size, (low, high) in PLAUSIBLE_SIZES.items():
        is_plausible = f"({size} >= {low} AND {size} <= {high}) IS TRUE"
        features += [
            f"if({no_earlier_size} AND {is_plausible}, {value}, 0D)"
            for value in ("1D", f"ln({size})")
        ]
        no_earlier_size += f" AND NOT {is_plausible}"
    return features


def _fit_regression(training_df: DataFrame) -> Column:
    """Fit the regression in one pass and return its prediction as a column expression."""
    features = _feature_expressions()
    examples = training_df.select(
        "label",
        array_to_vector(F.expr(f"array({', '.join(features)})")).alias("features"),
    )
    model = LinearRegression(solver="normal", regParam=REGULARISATION).fit(examples)
    terms = (
        f"{weight!r}D * {feature}"
        for weight, feature in zip(model.coefficients.toArray().tolist(), features)
    )
    return F.expr(" + ".join(terms)) + model.intercept


def _sum_residuals(
    training_df: DataFrame, places: TraversalResult
) -> MaterializedTable:
    """Sum ``weight`` and ``residual`` per place at every level. Each search is split evenly across its areas."""
    weighted_residuals = training_df.selectExpr(
        "label - expected AS residual",
        "try_divide(1, array_size(areaids)) AS share",
        "areaids",
    )
    return store(
        add_place(explode_areas(weighted_residuals), places, *_LEVELS)
        .groupBy(*_LEVELS)
        .agg(
            F.expr("sum(share) AS weight"), F.expr("sum(share * residual) AS residual")
        )
        .unpivot(["weight", "residual"], list(_LEVELS), "level", "place")
        .groupBy("level", "place")
        .agg(F.sum("weight").alias("weight"), F.sum("residual").alias("residual"))
    )


def _add_premium(
    search_areas: DataFrame, places: TraversalResult, residuals: MaterializedTable
) -> DataFrame:
    """Add each area's ``premium``, refined level by level from the root down."""
    enriched = add_place(search_areas, places, *_LEVELS).withColumn(
        "premium", F.lit(0.0)
    )
    smoothed = F.expr(
        f"coalesce((residual + {PRIOR_SEARCHES} * premium) / (weight + {PRIOR_SEARCHES}), premium)"
    )
    for level in _LEVELS:
        totals = apply_join_hint(residuals).filter(F.col("level") == level)
        joined = join_lookup(
            enriched,
            totals.selectExpr(f"place AS {level}", "weight", "residual"),
            [level],
            "left",
        )
        enriched = joined.withColumn("premium", smoothed).drop("weight", "residual")
    return enriched
