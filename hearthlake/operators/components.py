"""Connected components by graph contraction.

Every node points to its smallest lower neighbour, each resulting tree is contracted to its root, and the process
repeats on the smaller graph of roots. Two such passes at least halve the nodes that still have edges, so long chains
take no more passes than dense clusters, and neighbours are only aggregated, never collected into lists.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.operators.hierarchy import (
    HierarchySpec,
    TraversalResult,
    traverse_ancestors,
)
from hearthlake.operators.joins import join_lookup, apply_join_hint
from hearthlake.scratch import store

# Roots have no row, so every traversal ends at a missing parent, which is its root.
_PARENT_LINKS = HierarchySpec(node="high", parent="low", ends="string(NULL)")


def connected_components(nodes: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add ``component``, the smallest ``key`` connected to the node, and ``component_size``.

    ``nodes`` has one row per key, and ``edges`` has two columns of keys.
    """
    labelled = nodes.withColumn("component", F.col(key))
    remaining = store(_normalise_edges(edges))
    while remaining.n_rows:
        roots = traverse_ancestors(
            remaining.rows.groupBy("high").agg(F.min("low").alias("low")), _PARENT_LINKS
        )
        labelled = _replace_with_roots(labelled, "component", roots)
        contracted = store(
            _normalise_edges(
                _replace_with_roots(
                    _replace_with_roots(remaining.rows, "low", roots), "high", roots
                )
            )
        )
        remaining.discard()
        remaining = contracted
    labelled = store(labelled).rows
    sizes = store(
        labelled.groupBy("component").agg(F.count("*").alias("component_size"))
    )
    return join_lookup(labelled, apply_join_hint(sizes), ["component"])


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("least(a, b) AS low", "greatest(a, b) AS high")
        .distinct()
    )


def _replace_with_roots(
    df: DataFrame, column: str, roots: TraversalResult
) -> DataFrame:
    joined = join_lookup(
        df,
        roots.lookup.selectExpr(f"high AS {column}", "next_id AS _root"),
        [column],
        "left",
    )
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_root")
