"""Test that the Bloom filter avoids most shuffling during erasure without changing the result."""

import pytest

from hearthlake.operators import sieve
from hearthlake.operators.places import resolve_hierarchy
from hearthlake.plans import load, retention
from hearthlake.sinks.lake import Lake
from tests.support import brute_force
from tests.support.made_up import make_df, make_log_rows, make_place
from tests.support.spark import assert_same_rows, rows_of
from tests.support.watching import capture_input_row_counts


@pytest.mark.parametrize("n_words", [1, sieve.WORDS])
def test_bloom_filter_split_has_no_false_negatives_or_dropped_rows(
    spark, monkeypatch, n_words
):
    monkeypatch.setattr(sieve, "WORDS", n_words)
    df = spark.range(500).selectExpr("nullif(id, 0) AS key")
    candidates, excluded = map(
        rows_of,
        sieve.build_bloom_filter(df.filter("key IS NULL OR key < 20"), ["key"]).split(
            df
        ),
    )
    assert set(candidates) >= {(key or None,) for key in range(20)} and excluded
    assert_same_rows(df, candidates + excluded)


@pytest.mark.parametrize("n_words", [1, sieve.WORDS])
def test_erasure_joins_only_bloom_filter_candidates(
    spark, tmp_path, monkeypatch, n_words
):
    searches = [
        {"user_id": price % 20, "pricelow": price, "areaids": [1, 2]}
        for price in range(400)
    ]
    geography = [make_place(1, 0, "North")]
    lake = Lake(spark, str(tmp_path))
    log_df = make_df(spark, "search_log", make_log_rows(*searches)).localCheckpoint()
    load.load_searches(
        log_df, resolve_hierarchy(make_df(spark, "geography", geography)), lake
    )
    monkeypatch.setattr(sieve, "WORDS", n_words)
    join_counts = capture_input_row_counts(
        monkeypatch, retention, "join_matching_nulls"
    )

    assert (
        retention.erase_visitors(lake, log_df, spark.sql("SELECT int(7) AS user_id"))
        == 20
    )

    assert (max(join_counts) <= 40) == (n_words > 1)
    retained = [search for search in searches if search["user_id"] != 7]
    assert_same_rows(
        lake.clean.read(), [row.values() for row in brute_force.clean_data(retained)]
    )
    assert_same_rows(lake.enriched.read(), brute_force.enriched(retained, geography))
