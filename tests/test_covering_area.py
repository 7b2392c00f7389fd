"""Tests for the covering area: the lowest common ancestor of a record's areas."""

import re

from hearthlake.reports.searches import search_covering_area
from tests.support.made_up import make_log_rows, make_place, write_tables
from tests.support.plans import plan_text
from tests.support.spark import assert_same_rows
from tests.support.watching import capture_write_plans


def test_finds_covering_area_without_joining_paths_to_records(
    spark, tmp_path, as_if_large, monkeypatch
):
    geography = [
        make_place(5, 0, kind="country"),
        make_place(9, 5, kind="region"),
        make_place(1, 9),
        make_place(7, 9),
        make_place(3, 5),
    ]
    area_id_lists = [[1, 7], [1, 3, 7], [9, 1, 1], [7, 99], [1, 2], [99]]
    log_rows = make_log_rows(*({"areaids": area_ids} for area_ids in area_id_lists))
    plans = capture_write_plans(monkeypatch)
    result_df = search_covering_area(
        spark,
        write_tables(
            tmp_path, geography=[*geography, make_place(2, 0)], search_log=log_rows
        ),
    )
    expected = [
        (2, 9, 1, "region"),
        (3, 5, 0, "country"),
        (2, 9, 1, "region"),
        (1, 7, 2, None),
        (2, None, None, None),
    ]
    assert_same_rows(
        result_df,
        [
            (record_id, *covering_area)
            for record_id, covering_area in enumerate(expected)
        ],
    )
    assert not any(
        "record_id" in plan and re.search(r"\bpath#", plan)
        for plan in [*plans, plan_text(result_df)]
    )
