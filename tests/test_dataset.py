"""Tests that partitioned dataset writes stream rows to their output files."""

import pyarrow as pa

from hearthlake.files import Location
from hearthlake.sinks.dataset import OPEN_FILES, OPEN_FILES_SETTING, Dataset
from tests.support.spark import rows_of, settings


def test_task_opens_output_files_before_consuming_all_rows(spark, tmp_path):
    def add_file_count(batches):
        for batch in batches:
            yield batch.append_column(
                "n_files",
                pa.array([len(list(tmp_path.rglob("*.parquet")))] * len(batch)),
            )

    dataset = Dataset(
        Location(spark, str(tmp_path)),
        "value string, n_files bigint, country string",
        "country",
    )
    df = spark.range(200_000, numPartitions=1).selectExpr(
        "repeat('x', 500) AS value", "string(id % 2) AS country"
    )
    dataset.save(
        df.mapInArrow(add_file_count, "value string, country string, n_files bigint"),
        "append",
    )
    assert rows_of(dataset.read().selectExpr("count(*)", "max(n_files)")) == [
        (200_000, 2)
    ]


def test_writes_many_partitions_and_restores_session_config(spark, tmp_path):
    dataset = Dataset(
        Location(spark, str(tmp_path)), "id bigint, country string", "country"
    )
    df = spark.range(100, numPartitions=1).selectExpr(
        "id", f"string(id % {OPEN_FILES + 3}) AS country"
    )
    dataset.save(df, "overwrite")
    assert rows_of(dataset.read()) == rows_of(df)
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None
    with settings(spark, {OPEN_FILES_SETTING: "2"}):
        dataset.save(df, "overwrite")
        assert spark.conf.get(OPEN_FILES_SETTING) == "2"
