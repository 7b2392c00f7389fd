"""Shared helpers for joining a large, possibly skewed DataFrame to a lookup table that also grows with the data.

The lookup is broadcast if its measured size is within the limit. Otherwise a shuffle join is used, and adaptive
query execution (AQE) splits skewed partitions across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.scratch import MaterializedTable

# Session config key and default for the maximum in-memory size of a broadcast lookup, in megabytes.
BROADCAST_LIMIT_SETTING = "spark.hearthlake.broadcastLimitMb"
BROADCAST_LIMIT_MB = 64


def can_broadcast(table: MaterializedTable, times: int = 1) -> bool:
    """Return whether broadcasting is enabled and ``times`` broadcasts of the table fit within the memory limit."""
    spark = table.rows.sparkSession
    broadcast_enabled = not spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return broadcast_enabled and times * table.n_bytes <= _broadcast_limit_bytes(spark)


def apply_join_hint(table: MaterializedTable, even_keys: bool = False) -> DataFrame:
    """Return the table's rows with a broadcast hint if possible, otherwise a shuffle hash or sort-merge hint.

    Without a hint, Spark would broadcast any table whose compressed files are small, regardless of in-memory size.

    A shuffle hash join avoids sorting the other side but cannot spill. It therefore requires ``even_keys`` (the
    caller's guarantee that this table has no key skew) and a per-task size within the limit.
    """
    if can_broadcast(table):
        return F.broadcast(table.rows)
    spark = table.rows.sparkSession
    # AQE may coalesce small partitions down to one per core.
    n_tasks = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    can_hash_join = even_keys and table.n_bytes <= n_tasks * _broadcast_limit_bytes(
        spark
    )
    return table.rows.hint("shuffle_hash" if can_hash_join else "merge")


def collapse_duplicates_for_join(table: MaterializedTable, df: DataFrame) -> DataFrame:
    """Collapse exact duplicates before a shuffle join with ``table``, adding their count as ``n_copies``.

    Duplicates compress so well that Spark does not detect their partition as skewed. A broadcast join needs no
    shuffle, so in that case every row is kept, with ``n_copies`` set to 1.
    """
    if can_broadcast(table):
        return df.withColumn("n_copies", F.expr("1L"))
    return df.groupBy(*df.columns).agg(F.count("*").alias("n_copies"))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Join on same-named keys and an additional SQL ``condition``, allowing AQE to split skewed partitions.

    Spark does not split a skewed partition if a downstream aggregation or join could reuse the partitioning, and that
    step then runs in one task too. ``greatest(key, key)`` equals the key but is a different expression, which
    prevents the reuse.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    predicates = [
        f"greatest({key}, {key}) = {alias}" for key, alias in key_aliases.items()
    ]
    joined = df.join(
        lookup.withColumnsRenamed(key_aliases),
        F.expr(" AND ".join([*predicates, f"({condition})"])),
        how,
    )
    return joined.drop(*key_aliases.values())


def join_matching_nulls(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``join_lookup``, but with null-safe key equality."""
    join_key = f"struct({', '.join(keys)})"
    keyed_lookup = lookup.withColumn("_key", F.expr(join_key)).drop(*keys)
    return df.join(keyed_lookup, F.expr(f"{join_key} = _key"), how).drop("_key")


def _broadcast_limit_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(BROADCAST_LIMIT_MB))) << 20
