"""Tables whose in-memory size exceeds the broadcast limit are not broadcast, regardless of their size on disk."""

import json
import sqlite3
from contextlib import closing

import pytest

from hearthlake.operators.enrichment import add_place
from hearthlake.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    join_lookup,
    apply_join_hint,
)
from hearthlake.operators.places import resolve_hierarchy
from hearthlake.plans.load import load_from_database
from hearthlake.scratch import store
from tests.support.plans import final_plan
from tests.support.spark import assert_same_rows, settings
from tests.support.watching import capture_write_plans


@pytest.mark.parametrize("even_keys", [False, True])
@pytest.mark.parametrize(
    ("how", "n_rows"), [("inner", 1000), ("left", 1010), ("semi", 1000), ("anti", 10)]
)
def test_broadcast_depends_on_memory_limit_not_file_size(spark, how, n_rows, even_keys):
    lookup_df = store(
        spark.range(1000, numPartitions=1).selectExpr(
            "id", "repeat('x', 3000) AS value"
        )
    )
    for limit_mb, is_broadcast in (("4", True), ("2", False)):
        with settings(spark, {BROADCAST_LIMIT_SETTING: limit_mb}):
            joined_df = join_lookup(
                spark.range(1010), apply_join_hint(lookup_df, even_keys), ["id"], how
            )
            assert ("Broadcast" in final_plan(joined_df)) == is_broadcast
            assert joined_df.count() == n_rows


@pytest.mark.parametrize(
    ("limit_mb", "join"), [("1", "ShuffledHashJoin"), ("0", "SortMergeJoin")]
)
def test_uses_shuffled_hash_join_if_places_fit_and_splits_skewed_partitions(
    spark, as_if_large, limit_mb, join
):
    places = resolve_hierarchy(
        spark.range(1, 4).selectExpr(
            "id AS geographyid", "id - 1 AS parentid", "'Velmora' AS name"
        )
    )
    skewed_df = spark.range(40_000, numPartitions=8).selectExpr(
        "if(id < 20000, 3, id) AS areaid", "xxhash64(id) AS value"
    )
    low_threshold_conf = {
        BROADCAST_LIMIT_SETTING: limit_mb,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, low_threshold_conf):
        enriched_df = add_place(skewed_df, places, "country")
        assert f"{join}(skew=true)" in final_plan(enriched_df)
        assert_same_rows(
            enriched_df.groupBy("country").count(),
            [("Velmora", 20_000), (None, 20_000)],
        )


def test_load_never_broadcasts_geography_above_limit(spark, tmp_path, monkeypatch):
    # The places and the search are synthetic test data.
    places = [
        (node, node // 2, "Velmora" if node == 1 else "inner")
        for node in range(1, 30_001)
    ]
    db_path = tmp_path / "portal.sqlite"
    log_dir = tmp_path / "logs"
    with closing(sqlite3.connect(db_path)) as conn, conn:
        conn.execute("CREATE TABLE places (geographyid TEXT, parentid TEXT, name TEXT)")
        conn.executemany("INSERT INTO places VALUES (?, ?, ?)", places)
    log_dir.mkdir()
    (log_dir / "data1").write_text(
        json.dumps({"areaIDs": [1, 30_000, 30_000, 30_001, None]})
    )

    plans = capture_write_plans(monkeypatch)
    with settings(spark, {BROADCAST_LIMIT_SETTING: "1"}):
        lake = load_from_database(
            spark, str(log_dir), str(db_path), "places", str(tmp_path / "lake")
        )
    join_plans = [plan for plan in plans if "Join" in plan]
    assert len(join_plans) >= 3 and not any("Broadcast" in plan for plan in join_plans)
    expected = [
        (1, "Velmora"),
        (30_000, "Velmora"),
        (30_000, "Velmora"),
        (30_001, None),
        (None, None),
    ]
    assert_same_rows(lake.enriched.read().select("areaid", "country"), expected)
