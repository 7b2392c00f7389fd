"""Tests that merging log lines avoids redundant scans and recomputation."""

import json

import pytest

from hearthlake.errors import DataError
from hearthlake.operators.places import resolve_hierarchy
from hearthlake.plans import load, merge
from hearthlake.sinks.lake import Lake
from hearthlake.sources.log_files import read_lines
from tests.support import brute_force
from tests.support.made_up import make_df, make_place, write_log_files, write_tables
from tests.support.spark import assert_same_rows
from tests.support.watching import (
    capture_executed_plans,
    count_scans,
    capture_write_plans,
)

GEOGRAPHY = [make_place(1, 0, "North")]


@pytest.fixture(scope="module")
def places(spark):
    return resolve_hierarchy(make_df(spark, "geography", GEOGRAPHY))


def test_log_lines_are_deduplicated_once(spark, tmp_path, monkeypatch):
    # Synthetic log lines; the last one is intentionally malformed.
    log_dir = write_log_files(
        tmp_path / "logs",
        data1=['{"areaIDs": [1, 2]}'] * 2 + ['{"brokerID": 1}', '{"areaI'],
    )
    places = resolve_hierarchy(make_df(spark, "geography", [make_place(1, 0, "North")]))
    lake = Lake(spark, str(tmp_path / "lake"))
    plans = capture_write_plans(monkeypatch)
    assert merge.merge_logs(
        places, lake, read_lines(spark, log_dir)
    ) == merge.MergeResult(4, 1, 2)
    assert [
        dataset.read().count()
        for dataset in (lake.clean, lake.enriched, lake.quarantine)
    ] == [1, 2, 1]
    assert sum("Aggregate(" in plan for plan in plans) == 1


def test_merge_scans_large_history_once_and_collects_batch_stats_on_write(
    spark, tmp_path, places, monkeypatch
):
    # Synthetic log lines.
    lines = [
        json.dumps({"date": "2024-01-01 10:00:00", "priceLow": price})
        for price in range(50)
    ]
    lake = Lake(spark, str(tmp_path / "lake"))
    merge.merge_logs(
        places,
        lake,
        read_lines(spark, write_log_files(tmp_path / "old", data1=lines[1:])),
    )
    batch_df = read_lines(spark, write_log_files(tmp_path / "new", data2=lines[:2]))
    plans = capture_executed_plans(monkeypatch)
    assert merge.merge_logs(places, lake, batch_df) == merge.MergeResult(2, 1, 0)
    assert count_scans(plans, lake.seen.location.path) == 1
    assert not any("partial_collect_set" in plan for plan in plans)


@pytest.mark.parametrize(
    ("limit", "value"),
    [("BYTES_PER_KEY", 0), ("BYTES_PER_KEY", 10**9), ("USEFUL_KEYS", 0)],
)
def test_every_merge_strategy_deduplicates_null_and_edge_case_rows(
    spark, tmp_path, places, monkeypatch, limit, value
):
    # Synthetic log lines; one is intentionally malformed.
    duplicate_entries = [
        {"garage": True},
        {"date": "never"},
        {"date": "2024-01-07 23:59:59", "areaIDs": [1, 1, None]},
        {},
    ]
    new_entries = [
        {"balcony": True},
        {"areaIDs": []},
        {"date": "2024-01-08 00:00:00", "areaIDs": [1, 1, None]},
    ]
    old_lines = [
        *map(
            json.dumps,
            [
                *duplicate_entries,
                *(
                    {"priceLow": price}
                    for price in range(10 * merge.LARGE_HISTORY_RATIO)
                ),
            ],
        )
    ]
    new_lines = [
        *map(json.dumps, (duplicate_entries + new_entries) * 2),
        "",
        '{"date": "2024-03-04 10:00:00", "areaI',
    ]
    lake = Lake(spark, str(tmp_path / "lake"))
    monkeypatch.setattr(merge, limit, value)
    for name, lines in {"old": old_lines, "new": new_lines, "blank": [""]}.items():
        merge.merge_logs(
            places,
            lake,
            read_lines(spark, write_log_files(tmp_path / name, data1=lines)),
        )
    searches = [brute_force.record(line) for line in old_lines + new_lines]
    assert_same_rows(
        lake.clean.read(), [row.values() for row in brute_force.clean_data(searches)]
    )
    assert_same_rows(lake.enriched.read(), brute_force.enriched(searches, GEOGRAPHY))
    assert lake.quarantine.read().count() == 1


def test_load_validates_geography_and_reuses_resolved_hierarchy(
    spark, tmp_path, places, monkeypatch
):
    # Synthetic log line.
    log_dir = write_log_files(tmp_path / "logs", data1=['{"areaIDs": [1, 2]}'])
    lake_dir = str(tmp_path / "lake")
    geography_path = f"{write_tables(tmp_path, geography=GEOGRAPHY)}/geography.parquet"
    plans = capture_write_plans(monkeypatch)
    lake = load.load_logs(spark, log_dir, geography_path, lake_dir, located=places)
    assert sum("Join" in plan for plan in plans) == 1
    assert_same_rows(
        lake.enriched.read().select("areaid", "country"), [(1, "North"), (2, None)]
    )
    write_tables(tmp_path, geography=GEOGRAPHY * 2)
    with pytest.raises(DataError, match="repeated"):
        load.load_logs(spark, log_dir, geography_path, lake_dir, located=places)
