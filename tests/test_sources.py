"""Test reading from log directories and databases."""

import sqlite3
from contextlib import closing

import pytest

from hearthlake.errors import DataError, SourceError
from hearthlake.sources import sqlite
from hearthlake.sources.geography import read_geography
from hearthlake.sources.jdbc import read_jdbc_table
from hearthlake.sources.log_files import list_sources, read_json_logs, read_lines
from hearthlake.sources.sqlite import read_sqlite_table
from hearthlake.sources.tables import read_records, search_log
from tests.support.made_up import HIGHEST, LOWEST, write_log_files
from tests.support.spark import assert_same_rows, rows_of, settings

PLACES = [
    (LOWEST, None, ""),
    (-1, 0, None),
    (0, 0, " Ω "),
    (2**53 + 1, HIGHEST, "08"),
    (HIGHEST, 5, "it's"),
]


def create_database(path, table_ddl, rows):
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(f"CREATE TABLE geography {table_ddl}")
        connection.execute("CREATE VIEW places AS SELECT * FROM geography")
        connection.executemany("INSERT INTO geography VALUES (?, ?, ?)", rows)
    return str(path)


def test_read_lines_preserves_blank_lines_and_source_file_names(spark, tmp_path):
    folder = write_log_files(
        tmp_path / "logs",
        **{"data1": ["a", "", " b "], "day 1+2 100%": ["c"], "_SUCCESS": ["x"]},
    )
    assert list_sources(spark, folder) == ["data1", "day 1+2 100%"]
    expected = [("data1", "a"), ("data1", ""), ("data1", " b "), ("day 1+2 100%", "c")]
    assert_same_rows(read_lines(spark, folder), expected)


def test_nested_files_use_relative_path_as_source_name(spark, tmp_path):
    folder = write_log_files(tmp_path / "my logs", data1=["a"])
    write_log_files(tmp_path / "my logs" / "hour=12", data1=["b"])
    assert list_sources(spark, folder) == ["data1", "hour=12/data1"]
    assert rows_of(read_lines(spark, f"{folder}/")) == [
        ("data1", "a"),
        ("hour=12/data1", "b"),
    ]


def test_files_alongside_partition_directories_are_not_silently_skipped(
    spark, tmp_path
):
    folder = write_log_files(tmp_path / "logs", data2=["b"])
    write_log_files(tmp_path / "logs" / "source_file=day%2F1+", part=["a"])
    assert rows_of(read_lines(spark, folder)) == [("data2", "b"), ("day/1+", "a")]
    assert list_sources(spark, folder) == ["data2", "day/1+"]
    (tmp_path / "logs" / "outcome=accepted").mkdir()
    with pytest.raises(SourceError, match="data2, which would not be read"):
        read_lines(spark, folder)


def test_single_file_is_accepted_as_source(spark, tmp_path):
    file = f"{write_log_files(tmp_path / 'logs', data1=['a'], data2=['b'])}/data2"
    assert (list_sources(spark, file), rows_of(read_lines(spark, file))) == (
        ["data2"],
        [("data2", "b")],
    )


def test_large_file_is_split_across_partitions(spark, tmp_path):
    folder = write_log_files(tmp_path / "logs", data1=range(5000))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        partition_ids = rows_of(
            read_lines(spark, folder).selectExpr("spark_partition_id()")
        )
    assert len(partition_ids) == 5000 and len(set(partition_ids)) > 4


def test_field_missing_from_all_files_keeps_schema_type(spark, tmp_path):
    log_df = read_json_logs(
        spark,
        write_log_files(tmp_path / "logs", data1=['{"garage": true}', "  ", "cut"]),
    )
    assert dict(log_df.dtypes)["brokerids"] == "array<bigint>"
    assert_same_rows(log_df.select("garage", "bad_line"), [(True, None), (None, "cut")])


@pytest.mark.parametrize(
    ("definition", "table"),
    [
        ("(geographyid BIGINT, parentid INT, name VARCHAR(9))", "geography"),
        ("(geographyid INTEGER PRIMARY KEY, parentid INT, name TEXT)", "geography"),
        (
            "(geographyid INT PRIMARY KEY, parentid INT, name TEXT) WITHOUT ROWID",
            "GEOGRAPHY",
        ),
        ("(geographyid INT, rowid INT, name TEXT)", "geography"),
        ("(geographyid INT, parentid INT, name TEXT)", "places"),
    ],
)
def test_sqlite_reads_each_row_exactly_once(spark, tmp_path, definition, table):
    path = create_database(tmp_path / "a place #1.sqlite", definition, PLACES)
    df = read_sqlite_table(spark, path, table, rows_per_task=2)
    assert_same_rows(df, PLACES)
    assert df.rdd.getNumPartitions() == (1 if table == "places" else 3)


@pytest.mark.parametrize("is_mounted", [True, False])
def test_cluster_reads_local_database_from_staged_copy(
    spark, tmp_path, monkeypatch, remote_folder, is_mounted
):
    monkeypatch.setattr(sqlite, "runs_on_one_machine", lambda _: False)
    path = create_database(
        tmp_path / "g.sqlite", "(geographyid INT, parentid INT, name TEXT)", PLACES
    )
    # Without this setting, Spark rejects changes to the checkpoint directory in a running session.
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(
            spark, {} if is_mounted else {"spark.checkpoint.dir": remote_folder}
        ):
            df = read_sqlite_table(spark, path, "geography")
    (tmp_path / "g.sqlite").write_text("out of the executors' reach")
    assert_same_rows(df, PLACES)


def test_jdbc_reads_each_row_exactly_once(spark, tmp_path):
    """Use Derby because it ships with Spark and, like SQLite, is an embedded database that needs no server."""
    spark.sparkContext._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:{tmp_path}/portal"
    places = [*PLACES, (None, 1, "no id")]
    source_df = spark.createDataFrame(
        places, "geographyId long, parentId long, name string"
    )
    source_df.coalesce(1).write.jdbc(f"{url};create=true", "geography")

    df = read_jdbc_table(spark, url, "geography", "geographyid", n_tasks=3)
    assert_same_rows(df, places)
    assert df.rdd.getNumPartitions() == 3
    assert_same_rows(read_geography(spark, url).drop("kind"), places)
    with pytest.raises(SourceError, match="over JDBC"):
        read_geography(spark, url, driver="no.such.Class")
    with pytest.raises(SourceError, match="table absent"):
        read_geography(spark, url, "absent")


def test_empty_sqlite_table_preserves_schema(spark, tmp_path):
    df = read_sqlite_table(
        spark, create_database(tmp_path / "g.db", "(a INT, b REAL, c)", []), "geography"
    )
    assert (df.dtypes, df.count()) == (
        [("a", "bigint"), ("b", "double"), ("c", "string")],
        0,
    )


def test_read_geography_handles_string_ids_and_missing_kind_column(spark, tmp_path):
    rows = [("1", 0, "a"), (" 2", "1.0", "b")]
    path = create_database(
        tmp_path / "g.sqlite", "(geographyId TEXT, parentId, name TEXT)", rows
    )
    assert rows_of(read_geography(spark, path)) == [
        (1, 0, "a", None),
        (2, 1, "b", None),
    ]


@pytest.mark.parametrize(
    ("kind", "ids", "named"),
    [
        ("REAL", (12.5, 0.5), "12.5"),
        ("INTEGER", (2, 0.5), "0.5"),
        ("TEXT", ("2", "x1"), "x1"),
    ],
)
def test_non_integer_id_raises_error_with_invalid_value(
    spark, tmp_path, kind, ids, named
):
    table_ddl = f"(geographyid {kind}, parentid {kind}, name TEXT)"
    valid_db = create_database(tmp_path / "sound", table_ddl, [(10**15, None, "a")])
    assert rows_of(read_geography(spark, valid_db)) == [(10**15, None, "a", None)]
    with pytest.raises(DataError, match=named):
        read_geography(
            spark,
            create_database(tmp_path / "broken", table_ddl, [(1, 0, "a"), (*ids, "b")]),
        )


def test_missing_or_invalid_sources_raise_descriptive_errors(spark, tmp_path):
    path = create_database(tmp_path / "g.sqlite", "(a INT, b INT, name TEXT)", [])
    (tmp_path / "text.db").write_text("not a database " * 20)
    spark.range(1).write.parquet(str(tmp_path / "numbers"))
    error_cases = {
        "no log folder": lambda: read_lines(spark, str(tmp_path / "absent")),
        "no table search_log": lambda: search_log(spark, str(tmp_path)),
        "no database file": lambda: read_geography(spark, str(tmp_path / "absent.db")),
        "no geography at": lambda: read_geography(spark, str(tmp_path / "absent")),
        "no such table": lambda: read_sqlite_table(spark, path, "absent"),
        "not a database": lambda: read_geography(spark, str(tmp_path / "text.db")),
        "lacks the columns geographyid, parentid": lambda: read_geography(spark, path),
        "missing or of another type: date": lambda: read_records(
            spark, str(tmp_path / "numbers")
        ),
    }
    for message, read_source in error_cases.items():
        with pytest.raises(SourceError, match=message):
            read_source()
    assert not (tmp_path / "absent.db").exists()
