"""End-to-end tests for the CLI, from raw log ingestion to extract export."""

import sqlite3
from contextlib import closing
from datetime import date
from fractions import Fraction

import pytest

from hearthlake.catalog import REPORTS, describe_report, parse_settings
from hearthlake.cli import main
from hearthlake.errors import SetupError
from tests.support.made_up import (
    make_df,
    make_log_rows,
    make_place,
    write_log_files,
    write_tables,
)
from tests.support.spark import rows_of


def test_raw_logs_to_extract_end_to_end(spark, tmp_path):
    raw_dir = write_log_files(
        tmp_path / "raw", data1=["{'areaIDs': (1, 2), 'listingType': 'rent'}", "cut"]
    )
    geography_path = f"{write_tables(tmp_path, geography=[make_place(1, 0, '08')])}/geography.parquet"
    lake_dir = str(tmp_path / "lake")
    extract_dir = str(tmp_path / "extract")
    assert main(["load-raw", raw_dir, geography_path, lake_dir]) == 0
    assert main(["compact", lake_dir]) == 0
    assert main(["extract", lake_dir, extract_dir, "08", ""]) == 0
    assert rows_of(
        spark.read.parquet(extract_dir).select("areaid", "country", "pricelow")
    ) == [(1, "08", 9), (2, None, 9)]


def test_lake_merge_verify_and_reenrich_workflow(spark, tmp_path, caplog):
    log_dir = write_log_files(
        tmp_path / "logs", data1=['{"areaIDs": [1]}', "{'areaIDs': [1, 1]}"]
    )
    write_tables(
        tmp_path,
        geography=[make_place(1, 0, "Old")],
        search_log=make_log_rows({"areaids": [1]}, {"areaids": [2]}),
    )
    geography_path, search_log_path, lake_dir = (
        str(tmp_path / name)
        for name in ("geography.parquet", "search_log.parquet", "lake")
    )
    assert main(["load", log_dir, geography_path, lake_dir, "--mergeable"]) == 0
    assert main(["recover", geography_path, lake_dir]) == 0
    assert main(["merge", search_log_path, geography_path, lake_dir, "--by-month"]) == 0

    write_tables(tmp_path, geography=[make_place(1, 0, "New")])
    assert main(["verify", geography_path, lake_dir]) == 1
    assert "Old: 0 missing, 3 stale" in caplog.text
    assert main(["reenrich", geography_path, lake_dir]) == 0
    assert main(["verify", geography_path, lake_dir]) == 0
    assert main(["status", lake_dir]) == 0


@pytest.mark.parametrize(
    ("name", "progress"),
    [("convert", "out"), ("load", "out"), ("load-raw", "out/raw_stream")],
)
def test_stream_processes_backlog_in_micro_batches(spark, tmp_path, name, progress):
    input_dir = write_log_files(
        tmp_path / "inbox", data1=['{"areaIDs": [1]}'], data2=['{"areaIDs": [2]}']
    )
    geography_path = f"{write_tables(tmp_path, geography=[make_place(1, 0, 'Velmora')])}/geography.parquet"
    assert (
        main(
            [
                "stream",
                name,
                input_dir,
                str(tmp_path / "out"),
                "--geography",
                geography_path,
                "--files-per-batch",
                "1",
            ]
        )
        == 0
    )
    assert (tmp_path / progress / "checkpoint" / "commits" / "1").exists()


def test_lake_with_database_geography_supports_merges_and_reports(
    spark, tmp_path, caplog
):
    with closing(sqlite3.connect(tmp_path / "portal")) as connection:
        connection.execute(
            "CREATE TABLE places AS SELECT '1' AS geographyid, '0' AS parentid, 'Velmora' AS name"
        )
    old_log_dir = write_log_files(
        tmp_path / "old", data1=['{"areaIDs": [1], "date": "2023-01-01 10:00:00"}']
    )
    new_log_dir = write_log_files(
        tmp_path / "new", data2=["{'areaIDs': [1, 1]}", "{'areaIDs': [2]}"]
    )
    search_log_path = f"{write_tables(tmp_path, search_log=make_log_rows({'user_id': 7, 'areaids': [2]}))}/search_log.parquet"
    database_path, lake_dir, output_dir = (
        str(tmp_path / name) for name in ("portal", "lake", "out")
    )
    assert (
        main(
            [
                "load",
                old_log_dir,
                database_path,
                lake_dir,
                "--table",
                "places",
                "--mergeable",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "merge",
                new_log_dir,
                database_path,
                lake_dir,
                "--table",
                "places",
                "--format",
                "raw",
            ]
        )
        == 0
    )
    assert main(["archive", lake_dir, str(tmp_path / "archive"), "2024-01-01"]) == 0
    assert main(["erase", lake_dir, search_log_path, search_log_path]) == 0
    assert main(["report", "lake_daily_demand", lake_dir, "--save", output_dir]) == 0
    assert rows_of(spark.read.parquet(output_dir)) == [("Velmora", None, 2, 1, 1, 1)]
    assert main(["report", "budget_percentiles", lake_dir]) == 1
    assert "needs the portal's tables" in caplog.text


def test_report_saves_output(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, search_log=make_log_rows({"garage": True}, {"garage": True})
    )
    assert (
        main(["report", "clean_records", tables_dir, "--save", str(tmp_path / "out")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1


def test_stream_saves_table_as_plain_parquet(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    save_dir = str(tmp_path / "saved")
    make_df(
        spark,
        "search_log",
        make_log_rows({"user_id": 7, "date": "2024-01-01 10:00:00"}) * 2,
    ).write.parquet(input_dir)
    assert (
        main(
            ["stream", "sessions", input_dir, str(tmp_path / "out"), "--save", save_dir]
        )
        == 0
    )
    assert rows_of(spark.read.parquet(save_dir).select("user_id", "n_records")) == [
        (7, 1)
    ]


def test_report_accepts_settings(spark, tmp_path, capsys):
    tables_dir = write_tables(
        tmp_path,
        search_log=make_log_rows({"user_id": 4711}),
        geography=[make_place(1, 1)],
    )
    assert main(["report", "detect_crawlers", tables_dir, "min_days=1"]) == 0
    assert "4711" in capsys.readouterr().out
    assert main(["report", "geography_countries", tables_dir, "strict=true"]) == 1


def test_settings_are_parsed_by_type():
    assert parse_settings("infer_listing_type", ["training_end=2024-03-01"]) == {
        "training_end": date(2024, 3, 1)
    }
    assert parse_settings("area_market_clusters", ["min_jaccard=0.1"]) == {
        "min_jaccard": Fraction(1, 10)
    }
    for invalid_setting in ("folder=elsewhere", "strict=perhaps"):
        with pytest.raises(SetupError):
            parse_settings("geography_countries", [invalid_setting])


def test_every_report_has_description_and_parseable_defaults(capsys):
    for name, report in REPORTS.items():
        assert main(["describe", name]) == 0
        assert report.__doc__.splitlines()[0] in capsys.readouterr().out
        defaults = describe_report(name).splitlines()[0].split()[1:]
        assert len(parse_settings(name, defaults)) == len(defaults)


def test_failed_job_returns_nonzero_exit_code(spark, tmp_path, caplog):
    assert main(["convert", str(tmp_path / "absent"), str(tmp_path / "out")]) == 1
    assert "there is no log folder" in caplog.text


def test_rejects_non_utf8_locale(spark, tmp_path, caplog):
    jvm_system = spark.sparkContext._jvm.System
    original_encoding = jvm_system.setProperty("sun.jnu.encoding", "ANSI_X3.4-1968")
    try:
        assert main(["status", str(tmp_path)]) == 1
    finally:
        jvm_system.setProperty("sun.jnu.encoding", original_encoding)
    assert "UTF-8" in caplog.text
