"""Test that the broadcast limit applies to the total size across all PageRank iterations."""

from hearthlake.operators.joins import BROADCAST_LIMIT_SETTING
from hearthlake.operators.pagerank import pagerank
from tests.support.spark import assert_same_rows, settings
from tests.support.watching import capture_write_plans


def test_scores_are_not_broadcast_when_cumulative_size_exceeds_limit(
    spark, monkeypatch
):
    cycle_edges = spark.range(10_000).selectExpr(
        "id AS source", "(id + 1) % 10000 AS target", "1L AS weight"
    )
    plans = capture_write_plans(monkeypatch)
    with settings(spark, {BROADCAST_LIMIT_SETTING: "1"}):
        assert_same_rows(
            pagerank(cycle_edges, iterations=3),
            [(node, 1, 1, 1e-4) for node in range(10_000)],
        )
    iteration_plans = [plan for plan in plans if "inflow" in plan]
    assert len(iteration_plans) == 3 and not any(
        "Broadcast" in plan for plan in iteration_plans
    )
