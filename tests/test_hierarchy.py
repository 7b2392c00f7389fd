"""Tests for ancestor traversal in hierarchies with deep chains, orphans and cycles."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthlake.errors import DataError
from hearthlake.operators.changes import apply_changes, build_place_history
from hearthlake.operators.hierarchy import (
    traverse_ancestors,
    nearest_value,
    collect_path,
)
from hearthlake.operators.places import require_unique_ids, resolve_countries
from hearthlake.operators.timeline import HOT_PLACE_VERSION_THRESHOLD, add_place_as_of
from tests.support import brute_force
from tests.support.made_up import change, make_df, make_place
from tests.support.spark import assert_same_rows, rows_of


def make_geography_df(spark, *places):
    return make_df(spark, "geography", list(places))


def test_resolves_ok_orphan_and_cycle_statuses(spark):
    expected = [
        (1, 0, "Velmora", "ok"),
        (0, 1, "Velmora", "ok"),
        (2, 0, None, "ok"),
        (3, None, None, "orphan"),
        (4, 99, None, "orphan"),
        (5, 4, None, "orphan"),
        (6, 6, None, "cycle"),
        (7, 8, None, "cycle"),
        (8, 9, None, "cycle"),
        (9, 7, None, "cycle"),
        (10, 9, None, "cycle"),
    ]
    names = {1: "Velmora", 2: None}
    geography_df = make_geography_df(
        spark,
        *(
            make_place(node, parent, names.get(node, "inner"))
            for node, parent, *_ in expected
        ),
    )
    assert_same_rows(resolve_countries(geography_df), expected)


@pytest.mark.parametrize("length", [3, 4, 5, 15, 16, 17, 300])
@pytest.mark.parametrize(("top", "status"), [(0, "ok"), (-1, "orphan")])
def test_cycle_does_not_stop_long_chain_traversal_early(spark, length, top, status):
    chain = [
        make_place(node, node - 1 if node > 1 else top) for node in range(1, length + 1)
    ]
    status_counts_df = (
        resolve_countries(make_geography_df(spark, make_place(1000, 1000), *chain))
        .groupBy("status")
        .count()
    )
    assert dict(rows_of(status_counts_df)) == {status: length, "cycle": 1}


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(parents=st.lists(st.integers(-1, 40), min_size=40, max_size=40))
def test_resolve_countries_matches_brute_force(spark, parents):
    places = [
        make_place(node, parent, f"place {node}") for node, parent in enumerate(parents)
    ]
    resolved = rows_of(resolve_countries(make_geography_df(spark, *places)))
    assert len(resolved) == len(places)
    assert {
        node: country for node, _, country, status in resolved if status == "ok"
    } == brute_force.countries(places)


def test_traversal_aggregates_ancestors_in_path_order(spark):
    geography_df = make_geography_df(
        spark,
        *(
            make_place(node, node - 1, "even" if node % 2 == 0 else None)
            for node in range(1, 8)
        ),
    )
    traversal = traverse_ancestors(
        geography_df,
        path=collect_path("geographyid"),
        even=nearest_value("if(name = 'even', geographyid, NULL)"),
    )
    expected = [
        (node, list(range(1, node + 1)), node - node % 2 or None, node - 1)
        for node in range(1, 8)
    ]
    assert_same_rows(
        traversal.rows.select("geographyid", "path", "even", "depth"), expected
    )


def test_strict_mode_rejects_orphans(spark):
    assert (
        resolve_countries(
            make_geography_df(spark, make_place(1, 0), make_place(2, 1)), strict=True
        ).count()
        == 2
    )
    with pytest.raises(DataError, match=r"2 \(orphan\)"):
        resolve_countries(
            make_geography_df(spark, make_place(1, 0), make_place(2, 3)), strict=True
        )


def test_uniqueness_check_reports_duplicate_ids(spark):
    with pytest.raises(DataError, match="such as 2$"):
        require_unique_ids(
            make_geography_df(
                spark, make_place(1, 0), make_place(2, 1), make_place(2, 1)
            )
        )


def test_applies_latest_change_per_place(spark):
    change_feed = [
        change(9, 1, "update", 1, 0, "earlier"),
        change(2, 2, "update", 1, 0, "same time"),
        change(3, 2, "insert", 1, 0, "latest"),
        change(4, 1, "delete", 2),
        change(5, 1, "delete", 77),
    ]
    updated_df = apply_changes(
        make_geography_df(spark, make_place(1, 0), make_place(2, 1), make_place(3, 2)),
        make_df(spark, "geography_changes", change_feed),
    )
    assert rows_of(updated_df) == [(1, 0, "latest", None, 3), (3, 2, None, None, None)]


@pytest.mark.parametrize("n_days", [6, 3 * HOT_PLACE_VERSION_THRESHOLD])
def test_as_of_join_reflects_ancestor_changes(spark, n_days):
    """Place 3 is reparented daily, rotating between two countries and its own child (a cycle)."""
    geography_df = make_geography_df(
        spark,
        make_place(1, 0, "North"),
        make_place(2, 0, "South"),
        make_place(3, 1),
        make_place(4, 3, "town"),
    )
    change_feed = [
        change(day, day, "update", 3, (1, 2, 4)[day % 3]) for day in range(n_days)
    ]
    changes_df = make_df(spark, "geography_changes", change_feed)
    searches_df = changes_df.selectExpr(
        "change_id AS day", "changed_at", "4L AS areaid"
    )
    enriched_df = add_place_as_of(
        searches_df, "changed_at", build_place_history(geography_df, changes_df)
    ).drop("changed_at", "areaid")
    assert_same_rows(
        enriched_df,
        [(day, "town", ("North", "South", None)[day % 3]) for day in range(n_days)],
    )
