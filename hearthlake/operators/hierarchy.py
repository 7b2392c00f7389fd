"""Traverse a parent-pointer table from every node to its root, using self-joins (pointer jumping).

Each node holds aggregates over the ancestor path visited so far. A self-join appends the path of the next unvisited
ancestor, so the reachable depth multiplies with every pass: two passes cover a tree of a dozen levels and five a
chain of a thousand. Missing parents and cycles are reported in the result rather than raised as errors.

Values to compute along the path are given as aggregates. This yields every place with its root's name and id path::

    traverse_ancestors(geography, root=root_value("name"), path=collect_path("geographyid")).rooted
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.operators.joins import join_lookup, apply_join_hint
from hearthlake.scratch import MaterializedTable, store

# Self-joins per pass. The result of each pass is materialized.
HOPS = 3


@dataclass(frozen=True)
class HierarchySpec:
    """The parent-child relationship of a table's rows.

    ``ends`` is a SQL expression for the terminal status at a row, or null if traversal continues. Nodes are unique
    unless the table is ``timed``: then each row is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive),
    and a path is split into the intervals in which all of its rows are valid.
    """

    node: str
    parent: str
    ends: str
    timed: bool = False


GEOGRAPHY = HierarchySpec(
    "geographyid",
    "parentid",
    "CASE WHEN parentid = 0 THEN 'ok' WHEN parentid IS NULL THEN 'orphan' END",
)


@dataclass(frozen=True)
class PathAggregate:
    """An aggregate over a path, in SQL: ``start`` is its value for one node, and ``merge`` combines two segments.

    In ``merge``, which must be associative, ``{lower}`` and ``{upper}`` are placeholders for the segments' values.
    """

    start: str
    merge: str


def root_value(expr: str) -> PathAggregate:
    """Take the value of the topmost node on the path."""
    return PathAggregate(expr, "{upper}")


def nearest_value(expr: str) -> PathAggregate:
    """Take the first non-null value on the path, starting with the node's own."""
    return PathAggregate(expr, "coalesce({lower}, {upper})")


def path_min(expr: str) -> PathAggregate:
    """Take the minimum value on the path."""
    return PathAggregate(expr, "least({lower}, {upper})")


def path_max(expr: str) -> PathAggregate:
    """Take the maximum value on the path."""
    return PathAggregate(expr, "greatest({lower}, {upper})")


def collect_path(expr: str) -> PathAggregate:
    """Collect the values on the path into an array, from the top down to the node."""
    return PathAggregate(f"array({expr})", "concat({upper}, {lower})")


@dataclass(frozen=True)
class TraversalResult:
    """The result of ``traverse_ancestors``: each node, its path aggregates, and where its traversal stopped.

    ``status`` is the terminal status, ``'orphan'`` at a missing parent or ``'cycle'`` if the path never terminates.
    ``depth`` counts the hops to the last visited node, and ``next_id`` is that node's parent.
    """

    table: MaterializedTable

    @property
    def rows(self) -> DataFrame:
        """All nodes."""
        return self.table.rows.fillna({"status": "cycle"})

    @property
    def rooted(self) -> DataFrame:
        """The nodes that reach a root."""
        return self.table.rows.filter("status = 'ok'")

    @property
    def lookup(self) -> DataFrame:
        """All nodes, hinted for use as the lookup side of a join."""
        return apply_join_hint(self.table, even_keys=True).fillna({"status": "cycle"})


def traverse_ancestors(
    nodes: DataFrame,
    spec: HierarchySpec = GEOGRAPHY,
    keep: Sequence[str] = (),
    min_reach: int = 0,
    **aggregates: PathAggregate,
) -> TraversalResult:
    """Follow the parent links from every node, to any depth, and compute ``aggregates`` along each path.

    The node's own columns in ``keep`` are passed through. Cyclic paths are followed for at least ``min_reach`` nodes.
    """
    aggregates |= {
        "status": root_value(spec.ends),
        "next_id": root_value(spec.parent),
        "depth": PathAggregate("0L", "{lower} + {upper} + 1"),
    }
    if spec.timed:
        aggregates |= {
            "valid_from": path_max("valid_from"),
            "valid_to": path_min("valid_to"),
        }
    paths = nodes.selectExpr(
        spec.node,
        *keep,
        *(f"{agg.start} AS {name}" for name, agg in aggregates.items()),
    )
    # Materialize the table to measure its size, which decides whether the first pass can broadcast it.
    reach, previous = 1, store(paths)
    while True:
        table = store(
            _extend_paths(previous, spec, aggregates),
            n_open=F.expr("count_if(status IS NULL)"),
            deepest_end=F.expr("max(if(status IS NULL, 0, depth))"),
        )
        previous.discard()
        reach *= HOPS + 1
        # Depths are contiguous: if no completed path needed the full reach, all remaining paths are cyclic.
        if not table.measures["n_open"] or (
            table.measures["deepest_end"] + 2 < reach and reach >= min_reach
        ):
            return TraversalResult(table)
        previous = table


def find_cycles(cyclic_nodes: MaterializedTable) -> DataFrame:
    """For places with a cyclic path, return ``loop_id``, the smallest id on the cycle, and ``on_loop``, a node on it.

    A traversal with as many hops as the table has rows stops on the cycle, and a second one from there visits
    exactly the nodes of that cycle. Every node of a cycle is some node's ``on_loop``.
    """
    paths = traverse_ancestors(
        cyclic_nodes.rows,
        min_reach=cyclic_nodes.n_rows,
        loop_id=path_min("geographyid"),
    )
    cycle_ids = paths.lookup.selectExpr("geographyid AS on_loop", "loop_id")
    return join_lookup(
        paths.rows.selectExpr("geographyid", "next_id AS on_loop"),
        cycle_ids,
        ["on_loop"],
    )


def _extend_paths(
    table: MaterializedTable,
    spec: HierarchySpec,
    aggregates: Mapping[str, PathAggregate],
) -> DataFrame:
    """Run one pass: extend each active path ``HOPS`` times with the segment that starts at its ``next_id``."""
    paths = table.rows
    lookup = apply_join_hint(table, even_keys=True)
    ancestors = lookup.selectExpr(
        f"{spec.node} AS _up", *(f"{name} AS _up_{name}" for name in aggregates)
    )
    # A path that completes mid-pass uses its own id as the join key, which avoids the skew of a null key.
    join_condition = (
        f"if(status IS NULL, next_id, {spec.node}) = _up AND status IS NULL"
    )
    if spec.timed:
        join_condition += " AND valid_from < _up_valid_to AND _up_valid_from < valid_to"
    merge_exprs = {
        name: f"if(_up IS NULL, {name}, {agg.merge.format(lower=name, upper=f'_up_{name}')})"
        for name, agg in aggregates.items()
    }
    merge_exprs["status"] = "if(_up IS NULL, coalesce(status, 'orphan'), _up_status)"
    columns = [f"{merge_exprs.get(name, name)} AS {name}" for name in paths.columns]
    active_paths = paths.filter("status IS NULL")
    for _ in range(HOPS):
        active_paths = active_paths.join(
            ancestors, F.expr(join_condition), "left"
        ).selectExpr(*columns)
    return active_paths.union(paths.filter("status IS NOT NULL"))
