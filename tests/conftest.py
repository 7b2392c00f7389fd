"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from hearthlake.operators import ordered
from hearthlake.session import build_session
from tests.support import made_up
from tests.support.plans import assert_scales
from tests.support.spark import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            # The package is not installed on executors, so tasks must not import it from the working directory either.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone, so the tests use an unusual one.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def portal_tables():
    """Return the directory containing the sample portal tables."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    """Return a directory of small edge-case tables with ties, extreme values, nulls and hot keys."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.awkward_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def remote_folder(spark, tmp_path_factory):
    """Yield a ViewFs directory URI that, like an HDFS path, is only accessible through Hadoop."""
    local_dir = tmp_path_factory.mktemp("remote")
    spark.sparkContext._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{local_dir.name}.link./data", local_dir.as_uri()
    )
    with settings(
        spark, {f"fs.viewfs.mounttable.{local_dir.name}.link./data": local_dir.as_uri()}
    ):
        yield f"viewfs://{local_dir.name}/data"


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force small inputs through the large-input code paths: no broadcasts, and groups that span partitions.

    Also assert that the query plan of every Parquet write and Arrow collection scales to large inputs.
    """
    original_parquet = DataFrameWriter.parquet
    original_to_arrow = DataFrame.toArrow

    def check_and_write(writer, *args, **kwargs):
        assert_scales(writer._df)
        original_parquet(writer, *args, **kwargs)

    def check_and_collect(df):
        assert_scales(df)
        return original_to_arrow(df)

    monkeypatch.setattr(ordered, "HOT_ROWS", 20)
    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)
    monkeypatch.setattr(DataFrame, "toArrow", check_and_collect)
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_input_conf):
        yield
