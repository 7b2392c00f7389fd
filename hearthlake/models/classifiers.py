"""Two binary classifiers for a single search: rent versus sale, and broker versus private.

Both are logistic regressions on boolean features, given as SQL predicates. A null predicate counts as false, so every
record gets a probability. Records with identical features are aggregated before training, so the solver iterates over
a table that grows far more slowly than the log.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.functions.times import (
    SECONDS_PER_HOUR,
    period_number,
    received_before,
    utc_day,
)
from hearthlake.models import TRAINING_END
from hearthlake.operators.cleaning import (
    drop_brokers,
    is_sale_or_rent,
    is_broker_traffic,
    records,
)
from hearthlake.schema import AMENITIES, BOUNDS, CATEGORIES, LISTING_TYPES
from hearthlake.scratch import store
from hearthlake.sources import tables

MAX_ITERATIONS = 20
REGULARISATION = 0.001
TOLERANCE = 0.0001

# Lower edges of the buckets for numeric features.
BOUND_RANGES = {
    "price": (1, 100, 300, 1_000, 3_000, 10_000, 30_000, 100_000, 1_000_000),
    "livingarea": (1, 50, 100, 200),
    "rooms": (1, 2, 3, 5),
}
LIST_LENGTH_RANGES = (1, 2, 3, 4, 6, 9, 16)


@dataclass(frozen=True)
class Classifier:
    """A fitted logistic regression: the feature weights, keyed by SQL predicate, and the intercept."""

    weights: dict[str, float]
    intercept: float

    @staticmethod
    def fit(log: DataFrame, label: Column, features: Sequence[str]) -> Classifier:
        """Train on the log's records to predict ``label``. With no records, every probability is 0.5."""
        indicators = F.expr(
            f"array({', '.join(f'({feature}) IS TRUE' for feature in features)}) AS met"
        )
        examples = store(
            records(log, label.cast("double").alias("label"), indicators)
            .groupBy("label", "met")
            .count()
        )
        if not examples.n_rows:
            return Classifier(dict.fromkeys(features, 0.0), 0.0)
        estimator = LogisticRegression(
            weightCol="count",
            maxIter=MAX_ITERATIONS,
            regParam=REGULARISATION,
            tol=TOLERANCE,
        )
        model = estimator.fit(
            examples.rows.withColumn(
                "features", array_to_vector(F.col("met").cast("array<double>"))
            )
        )
        examples.discard()
        return Classifier(
            dict(zip(features, model.coefficients.toArray().tolist())), model.intercept
        )

    def probability(self) -> Column:
        """Return the probability as a plain column expression, which avoids building a vector per record."""
        margin = F.expr(
            " + ".join(
                f"if({feature}, {weight!r}D, 0D)"
                for feature, weight in self.weights.items()
            )
        )
        return 1 / (1 + F.exp(-margin - self.intercept))


def infer_listing_type(
    spark: SparkSession, folder: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Predict sale or rent for the private records that are unlabelled or arrived after the training period."""
    features = _preference_features()
    for prefix, edges in BOUND_RANGES.items():
        features += _bucket_conditions(f"{prefix}low", edges) + _bucket_conditions(
            f"{prefix}high", edges
        )
    log = drop_brokers(tables.search_log(spark, folder))
    is_training = is_sale_or_rent().eqNullSafe(True) & received_before(training_end)
    model = Classifier.fit(
        log.filter(is_training), F.col("listingtype") == "rent", features
    )
    scored = records(
        log.filter(~is_training), "listingtype", model.probability().alias("p_rent")
    )
    return scored.withColumn("predicted", F.expr("if(p_rent >= 0.5, 'rent', 'sale')"))


def score_broker_likeness(
    spark: SparkSession, folder: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Score how much each record after the training period resembles a broker's, from its time and filters only."""
    features = [
        *(f"hour = {hour}" for hour in range(24)),
        *(f"weekday = {weekday}" for weekday in range(7)),
        *_bucket_conditions("array_size(areaids)", LIST_LENGTH_RANGES),
        *(f"{bound} IS NULL" for bound in BOUNDS),
        *(f"listingtype = '{listingtype}'" for listingtype in LISTING_TYPES),
        *_preference_features(),
    ]
    log = tables.search_log(spark, folder).withColumns(
        {
            "hour": F.pmod(period_number("received_at", SECONDS_PER_HOUR), F.lit(24)),
            "weekday": F.weekday(utc_day("received_at")),
            "is_broker": is_broker_traffic(),
        }
    )
    is_training = received_before(training_end)
    model = Classifier.fit(log.filter(is_training), F.col("is_broker"), features)
    return records(
        log.filter(~is_training), "is_broker", model.probability().alias("score")
    )


def _preference_features() -> list[str]:
    categories = (f"category = '{category}'" for category in CATEGORIES)
    return [*categories, *AMENITIES, *(f"NOT {flag}" for flag in AMENITIES)]


def _bucket_conditions(expr: str, edges: Sequence[int]) -> list[str]:
    bounded_buckets = (
        f"{expr} >= {start} AND {expr} < {end}" for start, end in pairwise(edges)
    )
    return [*bounded_buckets, f"{expr} >= {edges[-1]}"]
