"""Tests that the duplicate search report prefilters by hash and compares candidates exactly."""

from hearthlake.reports import quality
from tests.support.made_up import NEW_YEAR, make_log_rows, write_tables
from tests.support.spark import rows_of
from tests.support.watching import capture_input_row_counts


def test_compares_only_records_with_matching_hashes(
    spark, tmp_path, as_if_large, monkeypatch
):
    # Spark's hash skips nulls, so the garage and balcony searches collide.
    same_hash_searches = [
        *({"garage": True, "user_id": user_id} for user_id in (1, 1, 2, None)),
        {"balcony": True, "user_id": 1},
    ]
    log_rows = make_log_rows(
        *same_hash_searches, *({"pricelow": price} for price in range(100, 400))
    )
    tables_dir = write_tables(
        tmp_path, search_log=[*log_rows, log_rows[0], log_rows[1], log_rows[-1]]
    )
    dedup_input_counts = capture_input_row_counts(
        monkeypatch, quality, "distinct_searches"
    )
    join_input_counts = capture_input_row_counts(
        monkeypatch, quality, "join_matching_nulls"
    )
    assert rows_of(quality.duplicate_search_report(spark, tables_dir)) == [
        (NEW_YEAR.date(), 308, 302, 3, 1, 2)
    ]
    assert dedup_input_counts == join_input_counts == [5]
