"""Cluster visitors into segments by their search preferences."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.operators.cleaning import visitor_records
from hearthlake.schema import AMENITIES
from hearthlake.scratch import store
from hearthlake.sources import tables

# Each feature is the fraction of a visitor's records that match one of these predicates.
FEATURES = ("listingtype = 'rent'", "category = 'residential'", *AMENITIES)

MAX_ITERATIONS = 40
# Training converges once no centroid moves further than this.
TOLERANCE = 0.005


def segment_visitors(
    spark: SparkSession, folder: str, n_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Assign every visitor to a segment by running k-means on their ``FEATURES``.

    ``n_records`` and ``rent_share``, the first feature, are included to help interpret the segments.
    """
    share_exprs = ", ".join(f"count_if({feature}) / count(*)" for feature in FEATURES)
    visitors = store(
        visitor_records(
            tables.search_log(spark, folder), "listingtype", "category", *AMENITIES
        )
        .groupBy("user_id")
        .agg(F.count("*").alias("n_records"), F.expr(f"array({share_exprs}) AS shares"))
    )
    features_df = visitors.rows.withColumn("features", array_to_vector("shares"))
    if visitors.n_rows:
        # The block solver fails when all visitors have identical features.
        k_means = KMeans(
            k=n_segments,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
            solver="row",
            predictionCol="segment",
        )
        segmented = k_means.fit(features_df).transform(features_df)
    else:
        segmented = features_df.withColumn("segment", F.lit(0))
    return segmented.selectExpr(
        "user_id", "n_records", "shares[0] AS rent_share", "segment"
    )
