"""Weighted PageRank implemented with iterative joins and aggregations."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.operators.joins import can_broadcast, apply_join_hint
from hearthlake.scratch import MaterializedTable, store

# A node with more outgoing weight than this may have too many links for one task.
HUB_WEIGHT = 1_000_000
LINKS_PER_TASK = 500_000


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return one row per ``node`` in the edge list, with weighted degrees ``n_in`` and ``n_out`` and its ``score``.

    ``edges`` has ``source``, ``target`` and ``weight``. Dangling nodes distribute their score uniformly, and the
    scores sum to 1. Each iteration is materialized to shared storage, so losing an executor recomputes only one.
    """
    edges = store(edges).rows
    endpoints = "inline(array((source AS node, 0L AS n_in, weight AS n_out), (target AS node, weight AS n_in, 0L AS n_out)))"
    nodes = store(
        edges.selectExpr(endpoints)
        .groupBy("node")
        .agg(*(F.sum(c).alias(c) for c in ("n_in", "n_out")))
    )
    links = store(
        edges.join(apply_join_hint(nodes), F.expr("source = node")).selectExpr(
            "node",
            "target",
            f"{damping}D * weight / n_out AS share",
            f"n_out > {HUB_WEIGHT} AS from_hub",
        ),
        n_from_hubs=F.count_if("from_hub"),
    )
    # Each iteration broadcasts new scores, so the limit applies to the combined size of all broadcasts.
    strategy = "broadcast" if can_broadcast(nodes, times=iterations) else "merge"

    # A score is the sum of incoming contributions plus a uniform base score; only the former needs a table.
    inflow, base_score = None, 1 / max(nodes.n_rows, 1)

    def add_score(df: DataFrame) -> DataFrame:
        if inflow is None:
            return df.withColumn("score", F.lit(base_score))
        joined = df.join(inflow.rows.hint(strategy), "node", "left")
        return joined.withColumn(
            "score", F.expr(f"coalesce(inflow, 0D) + {base_score!r}D")
        ).drop("inflow")

    with _prepare_links_for_join(links, strategy) as link_dfs:
        for _ in range(iterations if nodes.n_rows else 0):
            scored_links = reduce(DataFrame.union, map(add_score, link_dfs))
            contributions = scored_links.groupBy(F.expr("target AS node")).agg(
                F.expr("sum(score * share) AS inflow")
            )
            previous_inflow, inflow = inflow, store(
                contributions, total=F.sum("inflow")
            )
            base_score = (1 - inflow.measures["total"]) / nodes.n_rows
            if previous_inflow:
                previous_inflow.discard()
    return add_score(nodes.rows)


@contextmanager
def _prepare_links_for_join(
    links: MaterializedTable, strategy: str
) -> Iterator[list[DataFrame]]:
    """Yield the link DataFrames. If scores cannot be broadcast, repartition by node once instead of per iteration.

    Lost cache blocks are recomputed from the materialized table. Hub links are kept separate so that Spark can split
    their skewed partitions.
    """
    if strategy == "broadcast":
        yield [links.rows]
        return
    n_tasks = max(
        links.rows.sparkSession.sparkContext.defaultParallelism,
        links.n_rows // LINKS_PER_TASK,
    )
    non_hub_links = (
        links.rows.filter("NOT from_hub")
        .repartition(n_tasks, "node")
        .sortWithinPartitions("node")
    )
    hub_link_dfs = (
        [links.rows.filter("from_hub")] if links.measures["n_from_hubs"] else []
    )
    try:
        yield [non_hub_links.persist(StorageLevel.DISK_ONLY), *hub_link_dfs]
    finally:
        non_hub_links.unpersist()
