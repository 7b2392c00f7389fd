"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds a group's values in one task's memory. Here values are pre-aggregated into counts before
the shuffle and ranked with a distributed running sum; a quantile is then a regular aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.operators.ordered import add_running_sum


def compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Return one row per group and value, with its ``count``, the ``running`` count and the group's ``total``."""
    return add_running_sum(df.groupBy(*keys, value).count(), keys, [value], "count")


def percentile(value: str, percent: int) -> Column:
    """Aggregate ``compute_cumulative_counts`` output to the nearest-rank percentile.

    This is the smallest value with at least ``percent`` percent of the group at or below it.
    """
    return F.expr(f"min(if(running * 100 >= total * {percent}, {value}, NULL))")


def median(value: str) -> Column:
    """Aggregate ``compute_cumulative_counts`` output to the middle value, or the mean of the two middle values."""
    return (
        percentile(value, 50) / 2
        + F.expr(f"min(if(running * 2 > total, {value}, NULL))") / 2
    )
