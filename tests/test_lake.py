"""Tests for lake loads, incremental merges and maintenance, including recovery from interrupted jobs."""

import json
import random
from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from hearthlake.catalog import LAKE_REPORTS, REPORTS
from hearthlake.errors import DataError, SetupError, SourceError
from hearthlake.files import Location
from hearthlake.operators.places import resolve_hierarchy
from hearthlake.plans import load, maintenance, merge, retention
from hearthlake.reports import demand
from hearthlake.sinks.converted_logs import ConvertedLogs
from hearthlake.sinks.dataset import Dataset
from hearthlake.sinks.lake import Lake
from hearthlake.sources import tables
from tests.support import brute_force
from tests.support.files import get_data_file_mtimes, stopping_at
from tests.support.made_up import (
    make_df,
    make_log_rows,
    make_place,
    write_log_files,
    write_tables,
)
from tests.support.spark import assert_same_rows, rows_of, settings

GEOGRAPHY = [
    make_place(1, 0, "08"),
    make_place(2, 0, "Urnest/Halvo"),
    make_place(3, 0, ""),
    make_place(11, 1),
    make_place(12, 2),
]
EARLY_SEARCHES = [
    {"date": "2024-01-01 10:00:00", "areaids": [11, 11, 12], "listingtype": "sale"},
    {"date": "never", "areaids": [3, None, 99]},
    {"garage": True},
]
LATE_SEARCHES = [
    {"date": "2024-02-01 10:00:00", "areaids": [11]},
    {
        "date": "2024-01-01 10:00:00",
        "areaids": [11, 11, 12],
        "listingtype": "sale",
        "pricelow": 998,
    },
    {"areaids": [12], "brokerid": 4},
]


@pytest.fixture(scope="module")
def places(spark):
    return resolve_hierarchy(make_df(spark, "geography", GEOGRAPHY))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def geography_file(tmp_path):
    return f"{write_tables(tmp_path, geography=GEOGRAPHY)}/geography.parquet"


def make_log_df(spark, searches):
    return make_df(spark, "search_log", make_log_rows(*searches))


def assert_lake_matches(lake, searches, geography=GEOGRAPHY):
    assert_same_rows(
        lake.clean.read(), [row.values() for row in brute_force.clean_data(searches)]
    )
    assert_same_rows(lake.enriched.read(), brute_force.enriched(searches, geography))


def test_load_writes_datasets_quarantine_and_run_report(
    spark, tmp_path, geography_file
):
    entries = [
        {"areaIDs": [11, 99]},
        {"areaIDs": [11, 99], "page": 2},
        {},
        {"brokerID": 1},
        {"brokerIDs": [1]},
    ]
    lines = [
        *map(json.dumps, [*entries, {"areaIDs": []}]),
        "",
        '{"garage": 1}',
        '{"garage": 1}',
    ]
    log_dir = write_log_files(tmp_path / "logs", data1=lines)
    lake = load.load_logs(spark, log_dir, geography_file, str(tmp_path / "lake"))

    assert_lake_matches(lake, [brute_force.record(line) for line in lines])
    assert rows_of(lake.quarantine.read()) == [
        ("data1", '{"garage": 1}', "garage is not of type boolean", 2)
    ]
    assert lake.runs.last().status == "succeeded"
    stage_counts = {
        "lines": 9,
        "records": 6,
        "distinct": 5,
        "not_empty": 4,
        "no_broker": 3,
        "clean": 2,
    }
    assert dict(rows_of(lake.runs.last_stages())) == stage_counts | {
        "with_areas": 1,
        "enriched": 2,
        "with_country": 1,
    }


def test_invalid_source_preserves_previous_output(
    spark, tmp_path, places, lake, geography_file
):
    load.load_searches(make_log_df(spark, EARLY_SEARCHES), places, lake)
    mtimes_before = get_data_file_mtimes(tmp_path / "lake")
    log_dir = write_log_files(tmp_path / "logs", data1=["{}"])
    with pytest.raises(SourceError):
        load.load_logs(spark, str(tmp_path / "absent"), geography_file, lake.root.path)
    write_tables(tmp_path, geography=GEOGRAPHY * 2)
    with pytest.raises(DataError, match="repeated"):
        load.load_logs(spark, log_dir, geography_file, lake.root.path)
    assert get_data_file_mtimes(tmp_path / "lake") == mtimes_before


@pytest.mark.parametrize("job", [load.load_logs, load.load_raw_logs])
def test_empty_input_or_overlong_partition_name_preserves_previous_output(
    spark, tmp_path, lake, geography_file, job
):
    empty_dir = write_log_files(tmp_path / "empty")
    log_dir = write_log_files(tmp_path / "logs", data1=['{"areaIDs": [11]}'])
    assert (
        job(spark, empty_dir, geography_file, lake.root.path).clean.read().count() == 0
    )
    job(spark, log_dir, geography_file, lake.root.path)
    mtimes_before = get_data_file_mtimes(tmp_path / "lake")
    with pytest.raises(SourceError, match="no log lines"):
        job(spark, empty_dir, geography_file, lake.root.path)
    for name in ("é" * 124, "/" * 83):
        write_tables(tmp_path, geography=[make_place(11, 0, name)])
        with pytest.raises(DataError, match="too long"):
            job(spark, log_dir, geography_file, lake.root.path)
    assert get_data_file_mtimes(tmp_path / "lake") == mtimes_before


def test_load_from_database_requires_log_files(spark, tmp_path, lake):
    with pytest.raises(SourceError, match="no log files"):
        load.load_from_database(
            spark,
            write_log_files(tmp_path / "empty"),
            "portal.db",
            "places",
            lake.root.path,
        )
    assert not lake.root.exists()


def test_raw_load_overwrites_quarantine_and_records_conversion_failure(
    spark, tmp_path, places, geography_file
):
    log_dir = write_log_files(tmp_path / "logs", data1=["{'areaIDs': [12]}"])
    lake = load.load_logs(spark, log_dir, geography_file, str(tmp_path / "lake"))
    raw_dir = write_log_files(
        tmp_path / "raw",
        data2=[f"{{'areaIDs': [11], 'x': {'7' * 5000}}}", "cut", "cut", ""],
    )
    load.load_raw_logs(spark, raw_dir, geography_file, lake.root.path, mergeable=True)
    assert rows_of(lake.quarantine.read().drop("reason")) == [("data2", "cut", 2)]
    assert merge.recover_unconverted(places, lake).n_clean_added == 0
    assert_lake_matches(lake, [{"areaids": [11]}])
    with stopping_at(ConvertedLogs, "write"):
        load.load_raw_logs(spark, raw_dir, geography_file, lake.root.path)
    assert lake.runs.last().status == "failed"


def test_load_interrupted_between_writes_succeeds_on_rerun(spark, places, lake):
    load.load_searches(make_log_df(spark, EARLY_SEARCHES), places, lake)
    with stopping_at(Dataset, "write", call=2):
        load.load_searches(make_log_df(spark, LATE_SEARCHES[:1]), places, lake)
    assert lake.runs.last().status == "failed"

    # Country partitions missing from the new load must be dropped, regardless of the cluster's overwrite mode.
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        load.load_searches(make_log_df(spark, LATE_SEARCHES[:1]), places, lake)
    assert lake.runs.last().status == "succeeded"
    assert_lake_matches(lake, LATE_SEARCHES[:1])


def test_task_retries_do_not_duplicate_or_miscount_rows(spark, lake):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    clean_df = load.build_clean_rows(make_log_df(spark, EARLY_SEARCHES))
    assert (
        lake.clean.write(clean_df.mapInArrow(fail_first_attempt, clean_df.schema))[
            "n_rows"
        ]
        == 3
    )
    assert rows_of(lake.clean.read()) == rows_of(clean_df)


def test_lake_supports_remote_file_system(spark, places, geography_file, remote_folder):
    Location(spark, f"{remote_folder}/raw").add_file("data1", "{'areaIDs': [11, 12]}\n")
    lake = load.load_raw_logs(
        spark,
        f"{remote_folder}/raw",
        geography_file,
        f"{remote_folder}/lake",
        mergeable=True,
    )
    merge.merge_delivery(make_log_df(spark, EARLY_SEARCHES), places, lake)
    assert maintenance.compact(lake) == ["08", "Urnest/Halvo"]
    assert_lake_matches(lake, [{"areaids": [11, 12]}, *EARLY_SEARCHES])


def test_read_by_country_prunes_other_partitions(spark, tmp_path, places, lake):
    load.load_searches(make_log_df(spark, EARLY_SEARCHES), places, lake)
    for file in (tmp_path / "lake" / "enriched" / "country=Urnest%2FHalvo").glob(
        "*.parquet"
    ):
        file.write_text("damaged on purpose")
    assert dict(
        rows_of(lake.enriched.read(["08", None]).groupBy("country").count())
    ) == {"08": 2, None: 3}


def test_incremental_merges_match_full_load(spark, places, lake):
    merge_results = [
        merge.merge_delivery(make_log_df(spark, rows), places, lake)
        for rows in (EARLY_SEARCHES, LATE_SEARCHES + EARLY_SEARCHES, LATE_SEARCHES)
    ]
    assert merge_results == [
        merge.MergeResult(3, 3, 6),
        merge.MergeResult(6, 2, 4),
        merge.MergeResult(3, 0, 0),
    ]
    assert_lake_matches(lake, EARLY_SEARCHES + LATE_SEARCHES)


def test_merge_with_large_history_handles_hash_collisions(spark, places, lake):
    history = [
        {"garage": True},
        *({"pricelow": price} for price in range(2 * merge.LARGE_HISTORY_RATIO)),
    ]
    merge.merge_delivery(make_log_df(spark, history), places, lake)
    # Spark's hash skips nulls, so these two searches collide.
    merge.merge_delivery(
        make_log_df(spark, [{"garage": True}, {"balcony": True}]), places, lake
    )
    assert_lake_matches(lake, [*history, {"balcony": True}])


@pytest.mark.parametrize(
    ("owner", "method", "call"), [(Dataset, "write", 3), (Location, "move_to", 4)]
)
def test_interrupted_merge_does_not_lose_or_duplicate_rows(
    spark, places, lake, owner, method, call
):
    with stopping_at(owner, method, call):
        merge.merge_delivery(make_log_df(spark, EARLY_SEARCHES), places, lake)
    merge.merge_delivery(make_log_df(spark, EARLY_SEARCHES), places, lake)
    assert_lake_matches(lake, EARLY_SEARCHES)


def test_merge_appends_new_rows_after_mergeable_load(spark, places, lake):
    merge.merge_delivery(make_log_df(spark, LATE_SEARCHES), places, lake)
    load.load_searches(make_log_df(spark, EARLY_SEARCHES), places, lake, mergeable=True)
    assert merge.merge_delivery(
        make_log_df(spark, EARLY_SEARCHES + LATE_SEARCHES), places, lake
    ) == merge.MergeResult(6, 2, 4)
    assert_lake_matches(lake, EARLY_SEARCHES + LATE_SEARCHES)


def test_merge_rejects_non_mergeable_or_incomplete_load(spark, places, lake):
    with stopping_at(Dataset, "write", call=2):
        load.load_searches(
            make_log_df(spark, EARLY_SEARCHES), places, lake, mergeable=True
        )
    with pytest.raises(SetupError):
        merge.merge_delivery(make_log_df(spark, EARLY_SEARCHES), places, lake)
    load.load_searches(make_log_df(spark, LATE_SEARCHES), places, lake)
    with pytest.raises(SetupError):
        merge.merge_delivery(make_log_df(spark, EARLY_SEARCHES), places, lake)


def test_recover_unconverted_is_idempotent(spark, tmp_path, places, geography_file):
    # Synthetic lines: a JSON record, its raw-format duplicate, a new raw line, and two intentionally malformed lines.
    lines = [
        '{"areaIDs": [11]}',
        "{'areaIDs': [11]}",
        "{'areaIDs': [12, 1]}",
        "{'areaIDs': 12}",
        "{'areaI",
    ]
    log_dir = write_log_files(tmp_path / "logs", data1=lines)
    lake = load.load_logs(
        spark, log_dir, geography_file, str(tmp_path / "lake"), mergeable=True
    )
    assert [merge.recover_unconverted(places, lake) for _ in range(2)] == [
        merge.MergeResult(2, 1, 2),
        merge.MergeResult(2, 0, 0),
    ]
    assert_lake_matches(lake, [{"areaids": [11]}, {"areaids": [12, 1]}])


def test_reload_overwrites_only_selected_country_partitions(
    spark, tmp_path, places, lake
):
    load.load_searches(make_log_df(spark, EARLY_SEARCHES), places, lake)
    unaffected_partition = tmp_path / "lake" / "enriched" / "country=Urnest%2FHalvo"
    mtimes_before = get_data_file_mtimes(unaffected_partition)
    for _ in range(2):
        maintenance.reload_countries(
            make_log_df(spark, LATE_SEARCHES), places, lake, ["08", None, "Atlantis"]
        )
        assert [
            row[:2] for row in rows_of(maintenance.compute_partition_stats(lake))
        ] == [("08", 3), ("Urnest/Halvo", 1)]
    assert get_data_file_mtimes(unaffected_partition) == mtimes_before


def append_small_files(spark, places, lake, searches):
    for search in searches:
        clean_df = spark.createDataFrame(
            brute_force.clean_data([search]), lake.clean.schema
        )
        lake.enriched.save(load.build_enriched_rows(clean_df, places), "append")


def test_compaction_merges_small_files_and_is_idempotent(spark, places, lake):
    append_small_files(
        spark, places, lake, [EARLY_SEARCHES[0], EARLY_SEARCHES[0], EARLY_SEARCHES[1]]
    )
    rows_before = rows_of(lake.enriched.read())
    assert maintenance.compact(lake) == ["08", "Urnest/Halvo"]
    assert rows_of(lake.enriched.read()) == rows_before
    assert {row[-1] for row in rows_of(maintenance.compute_partition_stats(lake))} == {
        1
    }
    assert maintenance.compact(lake) == []


def test_compaction_splits_large_partition_evenly(spark, places, lake):
    rng = random.Random(2)
    searches = [
        {"areaids": [11], "pricelow": rng.getrandbits(62)} for _ in range(30_000)
    ]
    load.load_searches(make_log_df(spark, searches), places, lake)
    maintenance.compact(lake, file_bytes=50_000)
    sizes = lake.enriched.partitions()["08"].file_sizes()
    assert len(sizes) >= 5 and 30_000 < min(sizes) <= max(sizes) < 65_000
    assert lake.enriched.read().agg(
        F.count("*"), F.count_distinct("pricelow")
    ).first() == (30_000, 30_000)


def test_compaction_interrupted_during_overwrite_loses_no_rows(
    spark, tmp_path, places, lake
):
    append_small_files(spark, places, lake, [EARLY_SEARCHES[0], EARLY_SEARCHES[0]])
    rows_before = rows_of(lake.enriched.read())
    with stopping_at(Dataset, "overwrite_partitions"):
        maintenance.compact(lake)
    # Simulate an overwrite that deleted a partition's old files but did not commit the new ones.
    for file in (tmp_path / "lake" / "enriched" / "country=08").glob("*.parquet"):
        file.unlink()
    lake.finish_pending()
    assert rows_of(lake.enriched.read()) == rows_before
    assert get_data_file_mtimes(tmp_path / "lake" / "staging") == {}


def test_reenrichment_matches_fresh_load(spark, tmp_path, places, lake):
    load.load_searches(make_log_df(spark, EARLY_SEARCHES), places, lake)
    unaffected_partition = tmp_path / "lake" / "enriched" / "country=Urnest%2FHalvo"
    mtimes_before = get_data_file_mtimes(unaffected_partition)
    updated_geography = [make_place(1, 0, "Renamed"), *GEOGRAPHY[1:], make_place(99, 1)]

    transitions_df = maintenance.reenrich(
        lake, resolve_hierarchy(make_df(spark, "geography", updated_geography))
    )

    expected = [
        ("08", "Renamed", 2, 1),
        ("Urnest/Halvo",) * 2 + (1, 1),
        (None, "Renamed", 1, 1),
        (None, None, 2, 1),
    ]
    assert_same_rows(transitions_df, expected)
    assert_lake_matches(lake, EARLY_SEARCHES, updated_geography)
    assert get_data_file_mtimes(unaffected_partition) == mtimes_before


def test_verification_detects_duplicate_and_misplaced_rows(spark, places, lake):
    load.load_searches(make_log_df(spark, EARLY_SEARCHES[:1]), places, lake)
    assert rows_of(maintenance.verify_enriched(lake, places)) == [
        ("08", 2, 2, 0, 0),
        ("Urnest/Halvo", 1, 1, 0, 0),
    ]

    append_small_files(spark, places, lake, [EARLY_SEARCHES[0] | {"areaids": [11]}])
    places_without_12 = resolve_hierarchy(make_df(spark, "geography", GEOGRAPHY[:-1]))
    expected = [("08", 2, 3, 0, 1), ("Urnest/Halvo", 0, 1, 0, 1), (None, 1, 0, 1, 0)]
    assert_same_rows(maintenance.verify_enriched(lake, places_without_12), expected)


@pytest.mark.parametrize(
    ("owner", "method", "call"),
    [(Location, "move_to", 3), (Dataset, "overwrite_partitions", 1)],
)
def test_interrupted_archiving_does_not_lose_or_duplicate_rows(
    spark, places, lake, remote_folder, owner, method, call
):
    load.load_searches(
        make_log_df(spark, EARLY_SEARCHES + LATE_SEARCHES), places, lake, mergeable=True
    )
    with stopping_at(owner, method, call):
        retention.archive_searches(lake, remote_folder, date(2024, 2, 1))
    archive = retention.archive_searches(lake, remote_folder, date(2024, 2, 1))
    merge.merge_delivery(make_log_df(spark, EARLY_SEARCHES), places, lake)
    assert_lake_matches(archive, [EARLY_SEARCHES[0], LATE_SEARCHES[1]])
    assert_lake_matches(lake, [*EARLY_SEARCHES[1:], LATE_SEARCHES[0]])


@pytest.mark.parametrize("mergeable", [False, True])
def test_erasure_preserves_matching_searches_from_other_visitors(
    spark, places, lake, mergeable
):
    # EARLY_SEARCHES[0] and LATE_SEARCHES[1] become identical once their missing bounds are filled.
    searches_by_user = {
        7: [*EARLY_SEARCHES, LATE_SEARCHES[0]],
        8: [LATE_SEARCHES[1], EARLY_SEARCHES[2]],
        None: [LATE_SEARCHES[0]],
    }
    records_df = make_log_df(
        spark,
        [
            search | {"user_id": user_id}
            for user_id, searches in searches_by_user.items()
            for search in searches
        ],
    )
    visitors_df = spark.createDataFrame([(7,), (7,), (None,)], "user_id bigint")
    load.load_searches(records_df, places, lake, mergeable)
    with stopping_at(Dataset, "overwrite_partitions"):
        retention.erase_visitors(lake, records_df, visitors_df)
    assert retention.erase_visitors(lake, records_df, visitors_df) == 0
    assert_lake_matches(lake, [LATE_SEARCHES[0], LATE_SEARCHES[1], EARLY_SEARCHES[2]])
    assert not mergeable or lake.seen.read().count() == 3


def test_lake_reports_match_source_table_reports(spark, portal_tables, lake):
    with pytest.raises(SourceError, match="no dataset clean_data"):
        demand.lake_daily_demand(spark, lake.root.path)
    geography_df = tables.geography(spark, portal_tables)
    load.load_searches(
        tables.search_log(spark, portal_tables), resolve_hierarchy(geography_df), lake
    )
    lake.place_names.write(geography_df.select("geographyid", "name"))
    for name in LAKE_REPORTS[1:]:
        assert_same_rows(
            REPORTS[name](spark, lake.root.path),
            rows_of(REPORTS[name](spark, portal_tables)),
        )
