"""Test scalability: scan pruning, broadcast size checks, skew handling and shared scratch storage."""

from fractions import Fraction
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from hearthlake.errors import SetupError
from hearthlake.files import Location
from hearthlake.operators import overlap
from hearthlake.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    can_broadcast,
    join_lookup,
    apply_join_hint,
)
from hearthlake.operators.ordered import add_previous_non_null
from hearthlake.reports import demand, networks, searches, visitors
from hearthlake.scratch import scratch_scope, shared_folder, store
from hearthlake.sinks.dataset import Dataset
from hearthlake.sources import tables
from tests.support.made_up import make_log_rows, write_tables
from tests.support.plans import assert_scales, final_plan, plan_text, find_table_scan
from tests.support.spark import rows_of, settings


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(40_000, numPartitions=8).selectExpr(
        "if(id < 20000, 0, id) AS key", "xxhash64(id) AS value"
    )


def test_cleaning_and_enrichment_use_one_shuffle(spark, portal_tables):
    enriched = searches.enrich_country(spark, portal_tables)
    assert plan_text(enriched).count("Exchange hashpartitioning") == 1
    assert (
        "IsNull(brokerid)"
        in find_table_scan(enriched, "search_log").partition("PushedFilters")[2]
    )


def test_report_prunes_unused_columns(spark, portal_tables):
    scan = find_table_scan(
        visitors.visitor_retention(spark, portal_tables), "search_log"
    )
    assert scan.endswith(
        "struct<user_id:bigint,date:string,brokerid:bigint,brokerids:array<bigint>>"
    )


@pytest.mark.parametrize(
    "value",
    ["repeat('x', 3000)", "array_repeat(1L, 400)", "array(struct(repeat('x', 3000)))"],
)
def test_broadcast_check_uses_uncompressed_size(spark, value):
    table = store(
        spark.range(1000, numPartitions=1).selectExpr("id", f"{value} AS value")
    )
    assert table.folder.size() < 100_000 < 3_000_000 < table.n_bytes
    assert can_broadcast(table)
    with settings(spark, {BROADCAST_LIMIT_SETTING: "2"}):
        assert not can_broadcast(table)


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_skew_join_applies_even_when_grouping_by_join_key(
    spark, as_if_large, hot_rows, how
):
    lookup = apply_join_hint(store(spark.range(100).selectExpr("id AS key")))
    aggregated = (
        join_lookup(hot_rows, lookup, ["key"], how)
        .groupBy("key")
        .agg(F.count("*"), F.max("value"))
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, low_skew_thresholds):
        assert "skew=true" in final_plan(aggregated)


def test_add_previous_non_null_splits_hot_key_across_partitions(
    spark, as_if_large, hot_rows
):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        result = add_previous_non_null(
            hot_rows, ["key"], ["value"], F.col("value"), "last"
        )
        partition_counts = (
            result.filter("last IS NOT NULL").groupBy(F.spark_partition_id()).count()
        )
        sizes = [size for _, size in rows_of(partition_counts)]
    assert sum(sizes) == 19_999 and max(sizes) < 6000


def test_overlap_lookup_splits_hot_item_across_partitions(
    spark, as_if_large, monkeypatch
):
    def capture_partition_sizes(candidates, ranked):
        joined = original_lookup(candidates, ranked)
        sizes.extend(
            size
            for _, size in rows_of(
                joined.filter("item < 0").groupBy(F.spark_partition_id()).count()
            )
        )
        return joined

    original_lookup = overlap.with_members_set_aside
    sizes = []
    monkeypatch.setattr(overlap, "with_members_set_aside", capture_partition_sizes)
    monkeypatch.setattr(overlap, "BUCKET_MEMBERS", 100)
    items = "CASE WHEN id % 6 = 0 THEN array(-1, -2) WHEN id % 3 = 0 THEN array(-1, -2, id) ELSE array(id) END AS items"
    item_lists = spark.range(30_000).selectExpr("id AS member", "1L AS weight", items)
    memberships = item_lists.selectExpr(
        "member", "weight", "size(items) AS width", "explode(items) AS item"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert rows_of(
            overlap.find_overlapping_pairs(memberships, min_jaccard=Fraction(1, 2))
        ) == [(-2, -1, *[10_000] * 3)]
    assert sum(sizes) == 5000 and max(sizes) < 1000


@pytest.mark.parametrize(
    "report", [demand.country_demand_summary, visitors.search_sessions]
)
def test_report_scans_log_once_without_expand(
    spark, portal_tables, monkeypatch, report
):
    def capture_plan(writer, *args):
        plans.append(plan_text(writer._df))
        original_write(writer, *args)

    original_write = DataFrameWriter.parquet
    plans = []
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    combined_plans = plan_text(report(spark, portal_tables)) + "".join(plans)
    assert (
        combined_plans.count("search_log.parquet") == 1
        and "Expand" not in combined_plans
    )


def test_identical_area_lists_are_deduplicated_before_pairing(spark, tmp_path):
    # Generating pairs per visitor would produce 400 million pairs from these synthetic rows.
    bots = ({"user_id": bot_id, "areaids": list(range(400))} for bot_id in range(5000))
    tables_dir = write_tables(
        tmp_path, search_log=make_log_rows(*bots, {"user_id": -1, "areaids": [0, 1]})
    )
    pairs = networks.similar_area_audiences(spark, tables_dir)
    assert rows_of(pairs.groupBy("n_shared").count()) == [
        (5000, 400 * 399 // 2 - 1),
        (5001, 1),
    ]


def test_write_splits_only_large_partitions_across_tasks(spark, tmp_path, hot_rows):
    dataset = Dataset(
        Location(spark, str(tmp_path)), "value bigint, country string", "country"
    )
    df = hot_rows.selectExpr("value", "'Velmora' AS country")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for expected_rows, is_split in ((10**9, True), (10, False)):
            assert dataset.write(df, expected_rows)["n_rows"] == 40_000
            assert (len(dataset.partitions()["Velmora"].file_sizes()) > 1) == is_split


def test_assert_scales_rejects_unscalable_plans(spark, portal_tables):
    log_df = tables.search_log(spark, portal_tables)
    distinct_dates = log_df.select("date").distinct()
    numbered = distinct_dates.withColumn(
        "number", F.row_number().over(Window.orderBy("date"))
    )
    for unscalable_df in (
        log_df.repartition("user_id"),
        numbered,
        distinct_dates.crossJoin(spark.range(2)),
    ):
        with pytest.raises(AssertionError):
            assert_scales(unscalable_df)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_table = store(spark.range(1))
    with scratch_scope(spark):
        scoped_table = store(spark.range(1))
        assert Path(scoped_table.folder.path).is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert outer_table.folder.exists() and not scoped_table.folder.exists()


def test_cluster_requires_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        shared_folder(fake_spark)
