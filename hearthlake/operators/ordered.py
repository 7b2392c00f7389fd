"""Ordered per-key window operations that stay parallel under key skew.

A window partitioned by the key alone sends all of a crawler's rows to one task. Here the rows are first
range-partitioned on (key, order) into roughly equal sizes, regardless of their distribution. Windows run within each
range, and the few keys that span a range boundary carry one summary row over from each range to the next.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlake.operators.joins import join_matching_nulls, apply_join_hint
from hearthlake.scratch import store

# A key with up to this many rows is processed by a single task.
HOT_ROWS = 1_000_000


def add_previous_non_null(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add a column ``name`` with the last non-null ``value`` among the preceding rows of the same key.

    Equivalent to ``lag`` if the value is never null. Rows with a non-null value must not tie in ``order``. Only hot
    keys are range-partitioned; the others use a regular window.
    """

    def apply_window(rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            name,
            F.last(value, ignorenulls=True).over(_preceding_rows_window(keys, order)),
        )

    table = store(df)
    if table.n_rows <= HOT_ROWS:
        return apply_window(table.rows)
    hot_keys = store(
        table.rows.groupBy(*keys)
        .agg(F.count("*").alias("_n"))
        .filter(f"_n > {HOT_ROWS}")
        .drop("_n")
    )
    regular, skewed = (
        join_matching_nulls(table.rows, apply_join_hint(hot_keys), keys, how)
        for how in ("anti", "semi")
    )
    return apply_window(regular).unionByName(
        _add_previous_non_null_by_range(skewed, keys, order, value, name)
    )


def add_running_sum(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``value`` through the current row, and ``total``, its sum per key."""
    partitioned = _assign_ranges(df, keys, order)
    key_window = Window.partitionBy(*keys)
    carryover = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.sum(value).alias("_sum"))
        .select(
            *keys,
            "_range",
            F.sum("_sum")
            .over(_preceding_rows_window(keys, ["_range"]))
            .alias("_before"),
            F.sum("_sum").over(key_window).alias("_total"),
            F.count("*").over(key_window).alias("_n_ranges"),
        )
        .filter("_n_ranges > 1")
    )
    local_window = Window.partitionBy(*keys, "_range").orderBy(*order)
    local_sums = partitioned.withColumns(
        {
            "running": F.sum(value).over(
                local_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "total": F.sum(value).over(
                local_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    return _join_carryover(local_sums, carryover, keys).selectExpr(
        *df.columns,
        "running + coalesce(_before, 0) AS running",
        "coalesce(_total, total) AS total",
    )


def _add_previous_non_null_by_range(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    partitioned = _assign_ranges(df, keys, order)
    last_values = partitioned.groupBy(*keys, "_range").agg(
        F.max_by(value, F.when(value.isNotNull(), F.struct(*order))).alias("_tail")
    )
    previous_value = F.last("_tail", ignorenulls=True).over(
        _preceding_rows_window(keys, ["_range"])
    )
    carryover = last_values.select(
        *keys, "_range", previous_value.alias("_carried")
    ).filter("_carried IS NOT NULL")
    windowed = partitioned.withColumn(
        name,
        F.last(value, ignorenulls=True).over(
            _preceding_rows_window([*keys, "_range"], order)
        ),
    )
    return (
        _join_carryover(windowed, carryover, keys)
        .withColumn(name, F.coalesce(name, "_carried"))
        .drop("_carried")
    )


def _assign_ranges(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the range partition id as ``_range``. Boundaries are sampled, so materializing keeps them stable."""
    return store(
        df.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    ).rows


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_carryover(
    rows: DataFrame, carryover: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Safe to broadcast: only a range's first and last key can span a boundary, so at most two rows per partition.
    return join_matching_nulls(
        rows, F.broadcast(carryover), [*keys, "_range"], "left"
    ).drop("_range")
