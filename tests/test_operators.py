"""Test the generic operators against pure Python references, including hot keys that span partitions."""

import random
import statistics
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from hearthlake.operators import overlap
from hearthlake.operators.components import connected_components
from hearthlake.operators.frequent import find_frequent_rows
from hearthlake.operators.ordered import add_previous_non_null, add_running_sum
from hearthlake.operators.pagerank import pagerank
from hearthlake.operators.quantiles import median, percentile, compute_cumulative_counts
from hearthlake.reports.networks import area_flow_rank
from tests.support import brute_force
from tests.support.spark import assert_same_rows, rows_of, settings


@pytest.fixture
def keyed_rows():
    """Return (key, position, value) rows skewed towards one hot key, with long runs of null values."""
    rng = random.Random(3)
    keys = [rng.choice(["hot"] * 8 + [None, None, "a", "z"]) for _ in range(600)]
    values = [
        None if 20 < pos < 550 or rng.random() < 0.3 else rng.randrange(9)
        for pos in range(600)
    ]
    return list(zip(keys, range(600), values))


def test_add_previous_non_null(spark, as_if_large, keyed_rows):
    expected, last_non_null = [], {}
    for key, pos, value in keyed_rows:
        expected.append((key, pos, value, last_non_null.get(key)))
        if value is not None:
            last_non_null[key] = value
    df = spark.createDataFrame(keyed_rows, "key string, at int, value int")
    assert_same_rows(
        add_previous_non_null(df, ["key"], ["at"], F.col("value"), "last"), expected
    )


def test_add_running_sum(spark, as_if_large, keyed_rows):
    expected, totals = [], Counter()
    for key, pos, _ in keyed_rows:
        totals[key] += pos - 300
        expected.append((key, pos, pos - 300, totals[key]))
    df = spark.createDataFrame(
        [row[:3] for row in expected], "key string, at int, value int"
    )
    assert_same_rows(
        add_running_sum(df, ["key"], ["at"], "value"),
        [(*row, totals[row[0]]) for row in expected],
    )


def test_quantiles(spark, as_if_large):
    groups = {
        "one": [5],
        "even": [1, 2, 3, 10],
        "ties": [7] * 99 + [8],
        None: list(range(1, 1002)),
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key string, value int",
    )
    result = (
        compute_cumulative_counts(df, ["key"], "value")
        .groupBy("key")
        .agg(percentile("value", 99), median("value"))
    )
    expected_p99 = {"one": 5, "even": 10, "ties": 7, None: 991}
    assert_same_rows(
        result,
        [
            (key, expected_p99[key], float(statistics.median(groups[key])))
            for key in groups
        ],
    )


def make_memberships_df(spark, members):
    rows = [
        (item, member, weight, len(items))
        for member, (items, weight) in enumerate(members)
        for item in items
    ]
    return spark.createDataFrame(
        rows, "item long, member long, weight long, width long"
    )


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard", "min_size"),
    [(3, Fraction(0), 1), (5, Fraction(1, 5), 1), (1, Fraction(1, 2), 5)],
)
def test_find_overlapping_pairs(spark, monkeypatch, min_shared, min_jaccard, min_size):
    monkeypatch.setattr(overlap, "TILE_ITEMS", 7)
    monkeypatch.setattr(overlap, "BUCKET_MEMBERS", 3)
    rng = random.Random(4)
    members = [(rng.sample(range(80), width), 1) for width in (80, 60, 60, 40, 20)]
    for start in rng.choices(range(60), k=90):
        members.append(
            (
                rng.sample(range(start, start + 5), rng.randint(1, 5)),
                rng.choice([1, 1, 1, 4]),
            )
        )
    sizes, shared_counts = Counter(), Counter()
    for items, weight in members:
        sizes.update(dict.fromkeys(items, weight))
        shared_counts.update(dict.fromkeys(combinations(sorted(items), 2), weight))
    expected = [
        (a, b, n, sizes[a], sizes[b])
        for (a, b), n in shared_counts.items()
        if n >= min_shared
        and n >= min_jaccard * (sizes[a] + sizes[b] - n)
        and min(sizes[a], sizes[b]) >= min_size
    ]
    assert expected
    pairs = overlap.find_overlapping_pairs(
        make_memberships_df(spark, members), min_shared, min_jaccard, min_size
    )
    assert_same_rows(pairs, expected)


def test_overlap_counts_two_huge_lists_without_enumerating_their_pairs(spark):
    members = [
        (range(50_000), 1),
        (range(50_001), 1),
        ([1, 2], 1),
        *(([item], 3) for item in range(3, 50_000)),
    ]
    assert rows_of(
        overlap.find_overlapping_pairs(
            make_memberships_df(spark, members), min_shared=3
        )
    ) == [(1, 2, 3, 3, 3)]


def test_connected_components(spark):
    chain = random.Random(6).sample(range(100, 400), 300)
    components = [chain, [-1, 0], list(range(10, 50)), [7]]
    edges = [
        *pairwise(chain),
        (0, -1),
        (-1, 0),
        *((49, leaf) for leaf in range(10, 49)),
        (7, 7),
    ]
    nodes = spark.createDataFrame(
        [(node,) for component in components for node in component], "node long"
    )
    result = connected_components(
        nodes, "node", spark.createDataFrame(edges, "a long, b long")
    )
    expected = [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]
    assert_same_rows(result.select("node", "component", "component_size"), expected)


def test_pagerank_with_hub_and_dangling_nodes(spark, as_if_large, monkeypatch):
    monkeypatch.setattr("hearthlake.operators.pagerank.HUB_WEIGHT", 10)
    weights = {(1, 2): 3, (2, 1): 1, (2, 3): 1, (-4, 1): 2, (5, 6): 1} | {
        (1, leaf): 1 for leaf in range(10, 40)
    }
    edges = spark.createDataFrame(
        [(*edge, w) for edge, w in weights.items()],
        "source long, target long, weight long",
    )
    assert_same_rows(
        pagerank(edges, iterations=7), brute_force.pagerank(weights, iterations=7)
    )


@pytest.mark.parametrize("tables", ["portal_tables", "awkward_tables"])
def test_area_flow_rank(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    expected = brute_force.pagerank(
        brute_force.count_area_transitions(brute_force.visitor_records(tables_dir))
    )
    assert_same_rows(area_flow_rank(spark, tables_dir), expected)


def test_finds_frequent_rows_in_high_cardinality_data(spark):
    rng = random.Random(8)
    values = [
        rng.choice([None, 1, 2]) if rng.random() < 0.2 else rng.randrange(10**6)
        for _ in range(20_000)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        result = find_frequent_rows(
            spark.createDataFrame([(value,) for value in values], "value long"),
            0.05,
            0.01,
        )
    estimates = dict(rows_of(result))
    counts = Counter(values)
    assert set(estimates) == {None, 1, 2}
    assert all(
        0 <= counts[value] - estimate <= 0.01 * len(values)
        for value, estimate in estimates.items()
    )
