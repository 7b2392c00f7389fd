"""Forecast daily searches per country.

Demand is a country's level times a linear trend times a weekday factor. Small countries are too noisy for their own
trend or weekly seasonality, so both are fitted on the pooled data of all countries.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthlake.reports import inputs
from hearthlake.scratch import store

FORECAST_START = date(2024, 4, 17)

# Half-life of an observation's weight, in days.
HALF_LIFE = 60
# Spikes are capped at this multiple of the country's mean, plus a margin for very small countries.
SPIKE_LIMIT, SPIKE_MARGIN = 2.5, 3
MIN_DAYS_FOR_TREND = 28


def forecast_country_demand(
    spark: SparkSession, folder: str, start: date = FORECAST_START, n_days: int = 14
) -> DataFrame:
    """Forecast ``n_days`` from ``start`` using only earlier data, alongside each day's ``actual`` count."""
    daily = store(inputs.read_daily_searches(spark, folder)).rows
    training_df = inputs.fill_missing_days(
        daily.filter(F.col("search_day") < start),
        until=F.lit(start - timedelta(days=1)),
    )
    return (
        forecast(training_df, start, n_days)
        .join(daily, ["country", "search_day"], "left")
        .selectExpr(
            "country", "search_day", "coalesce(n_searches, 0) AS actual", "forecast"
        )
    )


def forecast(training_df: DataFrame, start: date, n_days: int) -> DataFrame:
    """Return the ``forecast`` per country and day, from gap-free daily counts that end the day before ``start``."""
    spike_cap = (
        SPIKE_LIMIT * F.avg("n_searches").over(Window.partitionBy("country"))
        + SPIKE_MARGIN
    )
    day = F.datediff("search_day", F.lit(start))
    demand = F.least("n_searches", spike_cap)
    history = store(
        training_df.select(
            "country",
            day.alias("day"),
            demand.alias("demand"),
            F.pow(2.0, day / HALF_LIFE).alias("weight"),
        ),
        n_days=-F.min("day"),
        mean_day=_weighted_mean("day"),
        mean_demand=_weighted_mean("demand"),
        mean_square=_weighted_mean("pow(day, 2)"),
        mean_product=_weighted_mean("day * demand"),
    )
    trend = _linear_trend(**history.measures)

    def estimate_factor(key: Column | str, name: str) -> DataFrame:
        ratio_to_trend = F.expr("sum(weight * demand)") / F.sum(F.col("weight") * trend)
        return history.rows.groupBy(key).agg(ratio_to_trend.alias(name))

    weekday = F.expr("pmod(day, 7)")
    return (
        estimate_factor("country", "level")
        .withColumn("day", F.expr(f"explode(sequence(0, {n_days - 1}))"))
        .withColumn("weekday", weekday)
        .join(estimate_factor(weekday.alias("weekday"), "factor"), "weekday", "left")
        .select(
            "country",
            F.date_add(F.lit(start), "day").alias("search_day"),
            (F.expr("level * coalesce(factor, 1)") * trend).alias("forecast"),
        )
    )


def _weighted_mean(expr: str) -> Column:
    return F.expr(f"sum(weight * ({expr})) / sum(weight)")


def _linear_trend(
    n_days: int | None,
    mean_day: float,
    mean_demand: float,
    mean_square: float,
    mean_product: float,
) -> Column:
    """Return the weighted least-squares trend over all countries, clamped above zero and flat for a short history."""
    if not mean_demand or n_days < MIN_DAYS_FOR_TREND:
        return F.lit(mean_demand or 1.0)
    slope = (mean_product - mean_day * mean_demand) / (mean_square - mean_day**2)
    return F.greatest(
        mean_demand + slope * (F.col("day") - mean_day), F.lit(mean_demand / 10)
    )
