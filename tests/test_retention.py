"""Test that erasure and archiving avoid redundant scans of the lake and leave unrelated rows unchanged."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from hearthlake.operators import sieve
from hearthlake.operators.joins import BROADCAST_LIMIT_SETTING
from hearthlake.operators.places import resolve_hierarchy
from hearthlake.plans import load, retention
from hearthlake.sinks.lake import Lake
from tests.support import brute_force
from tests.support.files import get_data_file_mtimes
from tests.support.made_up import make_df, make_log_rows, make_place
from tests.support.spark import assert_same_rows, settings
from tests.support.watching import (
    capture_executed_plans,
    count_scans,
    capture_input_row_counts,
)

# All places, visitors and searches in this file are synthetic test data.
GEOGRAPHY = [make_place(1, 0, "North"), make_place(2, 0, "South")]


@pytest.fixture(scope="module")
def places(spark):
    return resolve_hierarchy(make_df(spark, "geography", GEOGRAPHY))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def make_log_df(spark, searches):
    return make_df(spark, "search_log", make_log_rows(*searches))


def assert_lake_matches(lake, searches):
    assert_same_rows(
        lake.clean.read(), [row.values() for row in brute_force.clean_data(searches)]
    )
    assert_same_rows(lake.enriched.read(), brute_force.enriched(searches, GEOGRAPHY))


def test_erasure_joins_stored_rows_once(spark, places, lake, monkeypatch):
    log_df = make_log_df(
        spark, [{"user_id": user, "pricelow": user, "areaids": [1]} for user in (7, 8)]
    )
    load.load_searches(log_df, places, lake)
    join_counts = capture_input_row_counts(
        monkeypatch, retention, "join_matching_nulls"
    )
    plans = capture_executed_plans(monkeypatch)
    assert retention.erase_visitors(lake, log_df, log_df.filter("user_id = 7")) == 1
    assert count_scans(plans, lake.clean.location.path) == 2
    assert len(join_counts) == 1


@pytest.mark.parametrize(("n_words", "limit_mb"), [(1, "0"), (sieve.WORDS, "64")])
def test_erasure_handles_nulls_duplicates_and_empty_rows(
    spark, tmp_path, places, lake, monkeypatch, n_words, limit_mb
):
    erased = [
        {"areaids": [1, 1, None]},
        {"areaids": []},
        *({"pricelow": price} for price in range(200)),
    ]
    anonymous = {"areaids": [1, None]}
    others = [
        {"areaids": [1, 1, None], "livingarealow": 3},
        {"areaids": [2, 2]},
        {"areaids": [1, 1], "garage": True},
    ]
    searches_by_user = {7: [*erased, anonymous, {}], 8: others, None: [anonymous]}
    searches = [
        search | {"user_id": user}
        for user, rows in searches_by_user.items()
        for search in rows
    ] * 2
    lake_only_searches = [
        {"areaids": [1], "date": ""},
        {"areaids": [1], "date": "", "brokerids": []},
    ]
    load.load_searches(make_log_df(spark, searches + lake_only_searches), places, lake)
    unaffected_partition = tmp_path / "lake" / "enriched" / "country=South"
    mtimes_before = get_data_file_mtimes(unaffected_partition)
    log_df = make_log_df(spark, searches)
    monkeypatch.setattr(sieve, "WORDS", n_words)

    with settings(spark, {BROADCAST_LIMIT_SETTING: limit_mb}):
        n_erased = [
            retention.erase_visitors(lake, log_df, log_df.filter("NOT user_id <=> 8"))
            for _ in range(2)
        ]

    assert n_erased == [len(erased), 0]
    assert_lake_matches(lake, [anonymous, *others, *lake_only_searches])
    assert get_data_file_mtimes(unaffected_partition) == mtimes_before


def test_erasure_deletes_no_more_enriched_rows_than_search_produced(
    spark, places, lake
):
    log_df = make_log_df(spark, [{"user_id": 7, "areaids": [1]}])
    load.load_searches(log_df, places, lake)
    lake.enriched.save(lake.enriched.read().replace("North", "South"), "append")
    assert retention.erase_visitors(lake, log_df, log_df) == 1
    assert_same_rows(lake.clean.read(), [])
    assert_same_rows(lake.enriched.read().select("areaid", "country"), [(1, "South")])


def test_erasure_preserves_stored_schema_when_log_has_wider_types(spark, places, lake):
    searches = [
        {"user_id": 7, "areaids": [1]},
        {"user_id": 8, "areaids": [1], "livingarealow": 3},
    ]
    load.load_searches(make_log_df(spark, searches), places, lake)
    log_df = make_log_df(spark, searches).withColumn(
        "livingarealow", F.col("livingarealow").cast("decimal(38, 0)")
    )
    assert retention.erase_visitors(lake, log_df, log_df.filter("user_id = 7")) == 1
    assert_lake_matches(lake, searches[1:])


def test_archiving_scans_dataset_once_each_for_archived_and_retained_rows(
    spark, tmp_path, places, lake, monkeypatch
):
    searches = [
        {"date": f"2024-0{month}-01 10:00:00", "areaids": [1]} for month in (1, 2)
    ]
    load.load_searches(make_log_df(spark, searches), places, lake)
    plans = capture_executed_plans(monkeypatch)
    retention.archive_searches(lake, str(tmp_path / "archive"), date(2024, 2, 1))
    assert [
        count_scans(plans, dataset.location.path)
        for dataset in (lake.clean, lake.enriched)
    ] == [2, 2]


def test_archiving_handles_nulls_duplicates_and_invalid_dates(
    spark, tmp_path, places, lake
):
    before_cutoff = {"date": "2024-01-31 23:59:59", "areaids": [1, 1, None]}
    expired = [
        before_cutoff,
        before_cutoff | {"livingarealow": 3},
        before_cutoff | {"areaids": []},
    ]
    dates = [None, "", "2024-01-15", "2023-02-30 10:00:00", "2024-02-01 00:00:00"]
    retained = [{"date": date_str, "areaids": [1, 2]} for date_str in dates]
    load.load_searches(make_log_df(spark, [*expired, *retained, {}] * 2), places, lake)
    unaffected_partition = tmp_path / "lake" / "enriched" / "country=South"
    mtimes_before = get_data_file_mtimes(unaffected_partition)
    for _ in range(2):
        archive = retention.archive_searches(
            lake, str(tmp_path / "archive"), date(2024, 2, 1)
        )
        assert_lake_matches(archive, expired)
        assert_lake_matches(lake, retained)
    assert get_data_file_mtimes(unaffected_partition) == mtimes_before


def test_archiving_handles_empty_lake(spark, tmp_path, places, lake):
    load.load_searches(make_log_df(spark, []), places, lake)
    assert_lake_matches(
        retention.archive_searches(lake, str(tmp_path / "archive"), date(2024, 2, 1)),
        [],
    )
    assert_lake_matches(lake, [])
