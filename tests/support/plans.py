"""Helpers for inspecting physical plans to catch operators that work on a sample but do not scale."""

import re

# Operators that compare all pairs of rows or run row-at-a-time Python UDFs.
_UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df):
    """Execute the DataFrame and return the final adaptive query execution (AQE) plan."""
    df.collect()
    return plan_text(df).partition("== Initial Plan ==")[0]


def find_table_scan(df, table_name):
    """Return the plan's single FileScan line for a table."""
    (scan,) = (
        line
        for line in plan_text(df).splitlines()
        if "FileScan" in line and table_name in line
    )
    return scan


def assert_scales(df):
    """Assert that the plan has no unscalable operators or shuffles.

    Only global aggregates may shuffle to a single partition, and the search log must be aggregated before any shuffle.
    """
    for operator, ancestors in _walk_operators(plan_text(df)):
        assert not operator.startswith(_UNSCALABLE_OPERATORS), operator
        if ancestors and ancestors[0].startswith("Exchange SinglePartition"):
            assert re.match(r"\w*Aggregate\(keys?=\[\]", operator), operator
        if operator.startswith("FileScan") and "search_log.parquet" in operator:
            nearest = next(
                (
                    node
                    for node in ancestors
                    if "Aggregate(" in node or "Exchange " in node
                ),
                "Aggregate(",
            )
            assert "Aggregate(" in nearest, f"all copies of a log row reach {nearest}"


def _walk_operators(plan):
    """Yield each operator with its ancestors, nearest first."""
    path = []
    for indent, operator in re.findall(r"^([ :+-]*)(\w.*)$", plan, re.MULTILINE):
        path = [(depth, node) for depth, node in path if depth < len(indent)]
        yield operator, [node for _, node in reversed(path)]
        path.append((len(indent), operator))
