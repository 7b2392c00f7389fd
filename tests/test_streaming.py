"""Streaming tests with late and duplicate input, restarting after every input batch and once mid-batch."""

from datetime import datetime

import pytest

from hearthlake.errors import SetupError
from hearthlake.files import Location
from hearthlake.operators.places import resolve_hierarchy
from hearthlake.plans.load import load_searches
from hearthlake.plans.merge import merge_logs
from hearthlake.reports.visitors import search_sessions
from hearthlake.sinks.converted_logs import ConvertedLogs
from hearthlake.sinks.lake import Lake
from hearthlake.sources.log_files import read_json_logs, read_lines, stream_lines
from hearthlake.sources.tables import search_log, stream_table
from hearthlake.streaming.geography import CountryLookup, LiveCountries
from hearthlake.streaming.ingest import start_conversion_stream, start_load_stream
from hearthlake.streaming.runner import STATE_SETTINGS, start_deduplicated_stream
from hearthlake.streaming.searches import HourlyDemand, LatestSearches, Sessions
from tests.support.files import stopping_at
from tests.support.made_up import (
    NEW_YEAR,
    change,
    make_df,
    make_log_rows,
    make_place,
    write_log_files,
)
from tests.support.spark import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def places(spark):
    return resolve_hierarchy(
        make_df(spark, "geography", [make_place(1, 0, "Velmora"), make_place(2, 1)])
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def deliver(spark, tmp_path):
    """Run a stream over each input batch in turn, then force a replay of the last batch to simulate crash recovery."""

    def run_batches(start_stream, table_name, *batches):
        input_dir = tmp_path / "inbox"
        for batch_id, rows in enumerate(batches):
            make_df(spark, table_name, rows).coalesce(1).write.parquet(
                str(input_dir / str(batch_id))
            )
            start_stream(
                stream_table(spark, str(input_dir), table_name)
            ).awaitTermination()
        for commit_file in (tmp_path / "out" / "checkpoint" / "commits").glob(
            f"*{len(batches) - 1}*"
        ):
            commit_file.unlink()
        replay_query = start_stream(stream_table(spark, str(input_dir), table_name))
        replay_query.awaitTermination()
        assert replay_query.recentProgress[0].numInputRows > 0

    return run_batches


def make_visit(record_id, time, **fields):
    return {
        "record_id": record_id,
        "received_at": NEW_YEAR,
        "user_id": 7,
        "date": f"2024-01-01 {time}:00",
    } | fields


def make_timestamp(time):
    return datetime.fromisoformat(f"2024-01-01 {time}")


def test_deduplication_emits_row_only_in_first_batch_and_its_replay(
    spark, deliver, output
):
    emitted_batches = []

    def capture_batch(batch_df, batch_id):
        assert batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        emitted_batches.append(
            (batch_id, rows_of(batch_df.select("record_id", "n_copies")))
        )

    row1 = make_visit(1, "10:00")
    row2 = make_visit(2, "10:00")
    deliver(
        lambda log_df: start_deduplicated_stream(
            log_df, Location(spark, output), capture_batch
        ),
        "search_log",
        [row1] * 3,
        [row1, row2],
    )
    assert emitted_batches == [(0, [(1, 3)]), (1, [(2, 1)]), (1, [(2, 1)])]


def test_conversion_stream_writes_accepted_and_rejected_lines(spark, deliver, output):
    logs = ConvertedLogs(spark, output)
    batches = [(1, "data1", "{'garage': True}"), (2, "data1", "cut")], [
        (3, "data1", "{}")
    ]
    deliver(
        lambda lines_df: start_conversion_stream(lines_df, logs),
        "raw_log_lines",
        *batches,
    )
    stored_df = logs.read(numbered=True).select("line_id", "json_line", "rejected_line")
    assert rows_of(stored_df) == [
        (1, '{"garage": true}', None),
        (2, None, "cut"),
        (3, "{}", None),
    ]
    records_df = read_json_logs(spark, logs.accepted.path)
    assert_same_rows(
        records_df.select("garage", "bad_line"), [(True, None), (None, None)]
    )


def test_load_stream_writes_clean_enriched_and_quarantine_datasets(
    spark, deliver, output, places
):
    lake = Lake(spark, output)
    first_batch = [(1, "data1", '{"areaIDs": [2]}'), (2, "data1", "cut")]
    second_batch = [
        *first_batch,
        (3, "data2", '{"areaIDs": [2], "livingAreaLow": 3}'),
        (4, "data2", '{"areaIDs": [9]}'),
    ]
    deliver(
        lambda lines_df: start_load_stream(lines_df, places, lake),
        "json_log_lines",
        first_batch,
        second_batch,
    )
    assert rows_of(lake.enriched.read().select("areaid", "country")) == [
        (2, "Velmora"),
        (2, "Velmora"),
        (9, None),
    ]
    assert (lake.clean.read().count(), lake.quarantine.read().count()) == (3, 2)


def test_load_stream_recovers_from_failure_between_dataset_writes(
    spark, tmp_path, output, places
):
    lake = Lake(spark, output)
    input_dir = write_log_files(tmp_path / "inbox", data1=['{"areaIDs": [2, 9]}'])
    with stopping_at(Location, "move_to", call=3):
        start_load_stream(
            stream_lines(spark, input_dir), places, lake
        ).awaitTermination()
    start_load_stream(stream_lines(spark, input_dir), places, lake).awaitTermination()
    assert (lake.clean.read().count(), lake.enriched.read().count()) == (1, 2)


def test_load_merge_and_raw_and_json_streams_combine_without_duplicates(
    spark, tmp_path, output, places
):
    lake = Lake(spark, output)
    load_searches(
        make_df(spark, "search_log", make_log_rows({"areaids": [1]})),
        places,
        lake,
        mergeable=True,
    )
    raw_dir = write_log_files(
        tmp_path / "raw", data1=["{'areaIDs': [1]}", "{'areaIDs': (2,)}", "cut"]
    )
    for _ in range(2):
        merge_logs(places, lake, raw_lines=read_lines(spark, raw_dir))
    lines_by_format = {
        True: ["{'areaIDs': [2]}", "{'areaIDs': [3]}"],
        False: ['{"areaIDs": [3]}', '{"areaIDs": [4]}', "{'a': 1}"],
    }
    for is_raw, lines in lines_by_format.items():
        input_dir = write_log_files(tmp_path / f"inbox-{is_raw}", data2=lines)
        start_load_stream(
            stream_lines(spark, input_dir), places, lake, raw=is_raw
        ).awaitTermination()
    assert rows_of(lake.enriched.read().select("areaid")) == [(1,), (2,), (3,), (4,)]
    assert rows_of(lake.quarantine.read().drop("reason")) == [
        ("data1", "cut", 1),
        ("data2", "{'a': 1}", 1),
    ]


def test_checkpoint_reset_does_not_treat_new_batches_as_replays(
    spark, tmp_path, output, places
):
    lake = Lake(spark, output)
    for area_id in (1, 2):
        input_dir = write_log_files(
            tmp_path / f"inbox{area_id}", data1=[f'{{"areaIDs": [{area_id}]}}']
        )
        start_load_stream(
            stream_lines(spark, input_dir), places, lake
        ).awaitTermination()
        (tmp_path / "out" / "checkpoint").rename(tmp_path / f"progress{area_id}")
    assert rows_of(lake.enriched.read().select("areaid")) == [(1,), (2,)]


def test_new_stream_rejects_populated_non_mergeable_lake(
    spark, tmp_path, output, places
):
    lake = Lake(spark, output)
    load_searches(make_df(spark, "search_log", [make_visit(1, "10:00")]), places, lake)
    with pytest.raises(SetupError, match="repeats"):
        start_load_stream(
            stream_lines(spark, write_log_files(tmp_path / "inbox")), places, lake
        )


def test_hourly_demand(spark, deliver, output, places):
    table = HourlyDemand(spark, output)
    first_batch = [
        make_visit(1, "10:59", areaids=[1, 2, 9]),
        make_visit(2, "23:00", areaids=[1]),
    ]
    deliver(
        lambda log_df: table.follow(log_df, places),
        "search_log",
        first_batch,
        [first_batch[0], make_visit(3, "10:00", areaids=[None])],
    )
    expected = [
        (make_timestamp("10:00"), "Velmora", None, 1),
        (make_timestamp("10:00"), None, None, 2),
        (make_timestamp("23:00"), "Velmora", None, 1),
    ]
    assert_same_rows(table.read(), expected)
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_late_record_merges_two_sessions(spark, deliver, output):
    table = Sessions(spark, output)
    first_batch = [
        make_visit(1, "10:00"),
        make_visit(2, "11:00"),
        make_visit(3, "15:00"),
    ]
    deliver(
        table.follow,
        "search_log",
        first_batch,
        [
            first_batch[0],
            make_visit(4, "10:30"),
            make_visit(5, "14:45"),
            make_visit(6, "11:31"),
        ],
    )
    expected = [
        (7, make_timestamp("10:00"), make_timestamp("11:00"), 3),
        (7, make_timestamp("11:31"), make_timestamp("11:31"), 1),
        (7, make_timestamp("14:45"), make_timestamp("15:00"), 2),
    ]
    assert_same_rows(table.read(), expected)


def test_streaming_sessions_match_batch_report(spark, tmp_path, awkward_tables, output):
    search_log(spark, awkward_tables).repartition(6).write.parquet(
        str(tmp_path / "inbox")
    )
    table = Sessions(spark, output)
    table.follow(
        stream_table(spark, str(tmp_path / "inbox"), "search_log", files_per_batch=1)
    ).awaitTermination()
    assert table.version() == 5
    assert rows_of(table.read()) == rows_of(
        search_sessions(spark, awkward_tables).select(*table.read().columns)
    )


def test_late_record_is_counted_regardless_of_received_at(spark, deliver, output):
    table = Sessions(spark, output)
    batches = (
        [make_visit(day, f"10:{day:02}", received_at=NEW_YEAR.replace(day=day))]
        for day in (20, 21, 1)
    )
    deliver(table.follow, "search_log", *batches)
    assert rows_of(table.read()) == [
        (7, make_timestamp("10:01"), make_timestamp("10:21"), 3)
    ]


def test_batch_does_not_read_old_session_partitions(spark, tmp_path, output):
    table = Sessions(spark, output)
    input_dir = str(tmp_path / "inbox")

    def ingest_visits(*dates):
        rows = [make_visit(int(date[8:10]), "", date=date) for date in dates]
        make_df(spark, "search_log", rows).write.parquet(input_dir, mode="append")
        table.follow(stream_table(spark, input_dir, "search_log")).awaitTermination()

    ingest_visits("1970-01-01 10:00:00", "1970-01-05 23:50:00")
    (old_partition_file,) = (tmp_path / "out").glob("data/*/part=0/*.parquet")
    old_partition_file.write_text("damaged on purpose")
    ingest_visits("1970-01-06 00:10:00")
    cross_midnight_session = (
        7,
        datetime(1970, 1, 5, 23, 50),
        datetime(1970, 1, 6, 0, 10),
        2,
    )
    assert rows_of(table.read(lambda day: day > 0)) == [cross_midnight_session]


def test_older_search_does_not_overwrite_newer_search(spark, deliver, output):
    table = LatestSearches(spark, output)
    late_batch = [
        make_visit(9, "09:00"),
        make_visit(4, "10:00"),
        make_visit(1, "08:00", user_id=8),
    ]
    deliver(
        table.follow,
        "search_log",
        [make_visit(5, "10:00", listingtype="rent")],
        late_batch,
    )
    assert rows_of(table.read().select("user_id", "record_id", "pricelow")) == [
        (7, 5, 9),
        (8, 1, None),
    ]


def test_country_lookup_applies_renames_and_deletes(spark, deliver, output):
    live_countries = LiveCountries(spark, output)
    initial_df = make_df(
        spark,
        "geography",
        [make_place(1, 0, "Old"), make_place(2, 1), make_place(3, 1), make_place(4, 3)],
    )
    batches = [change(1, 5, "delete", 3)], [
        change(2, 4, "update", 3, 1),
        change(3, 4, "update", 1, 0, "New"),
    ]
    deliver(
        lambda changes_df: live_countries.follow(initial_df, changes_df),
        "geography_changes",
        *batches,
    )
    assert rows_of(live_countries.countries.read()) == [
        (1, 0, "New", "ok"),
        (2, 1, "New", "ok"),
        (4, 3, None, "orphan"),
    ]


def test_country_lookup_is_fully_initialized_and_writes_only_changed_rows(
    spark, tmp_path, output
):
    live_countries = LiveCountries(spark, output)
    input_dir = write_log_files(tmp_path / "inbox")
    roots = [make_place(1, 0, "A"), make_place(2, 0, "B")]
    initial_df = make_df(
        spark,
        "geography",
        [
            *roots,
            make_place(3, 1),
            make_place(4, 3),
            make_place(5, 1),
            make_place(6, 5),
            make_place(7, 9),
        ],
    )

    def apply_changes(*changes):
        if changes:
            make_df(spark, "geography_changes", changes).write.parquet(
                input_dir, mode="append"
            )
        live_countries.follow(
            initial_df, stream_table(spark, input_dir, "geography_changes")
        ).awaitTermination()
        return [
            row.country
            for row in live_countries.countries.read().orderBy("geographyid").collect()
        ]

    assert apply_changes() == [*"ABAAAA", None]
    changes = (
        change(1, 1, "update", 3, 2),
        change(2, 1, "update", 5, 1, "Renamed"),
        change(3, 1, "insert", 9, 4),
    )
    assert apply_changes(*changes) == apply_changes(*changes) == list("ABBBAABB")
    (version_dir,) = (tmp_path / "out" / "countries" / "data").glob("000000000001-*")
    assert rows_of(spark.read.parquet(str(version_dir)).select("geographyid")) == [
        (3,),
        (4,),
        (7,),
        (9,),
    ]
    assert live_countries.countries.table.version() == 1

    with stopping_at(CountryLookup, "update"):
        apply_changes(change(4, 2, "update", 3, 7))
    assert apply_changes() == ["A", "B", None, None, "A", "A", None, None]
