"""Tests for point-in-time enrichment of searches with place names and countries in a single log scan."""

from hearthlake.operators.timeline import HOT_PLACE_VERSION_THRESHOLD
from hearthlake.reports.searches import enrich_as_of_search_time
from tests.support.made_up import change, make_log_rows, make_place, write_tables
from tests.support.plans import plan_text
from tests.support.spark import assert_same_rows
from tests.support.watching import capture_write_plans


def test_log_is_scanned_and_joined_once_with_hot_place(
    spark, tmp_path, as_if_large, monkeypatch
):
    """The town's parent exists only on January 2 and 4, and place 4 is renamed daily, making it a hot key."""
    geography = [make_place(1, 0, "North"), make_place(3, 2, "town"), make_place(4, 1)]
    changes = [
        change(day, day, "insert" if day % 2 else "delete", 2, 1) for day in range(1, 5)
    ]
    changes += [
        change(100 + day, day, "update", 4, 1, f"name {day + 1}")
        for day in range(2 * HOT_PLACE_VERSION_THRESHOLD)
    ]
    dates = {day: f"2024-01-0{day} 00:00:00" for day in range(1, 6)}
    log_rows = make_log_rows(
        *({"date": date, "areaids": [3, 4]} for date in dates.values())
    )
    input_dir = write_tables(
        tmp_path, geography=geography, geography_changes=changes, search_log=log_rows
    )
    write_plans = capture_write_plans(monkeypatch)

    enriched_df = enrich_as_of_search_time(spark, input_dir)

    expected_town_rows = [
        (date, None, 3, "town", None if day % 2 else "North")
        for day, date in dates.items()
    ]
    assert_same_rows(
        enriched_df,
        expected_town_rows
        + [(date, None, 4, f"name {day}", "North") for day, date in dates.items()],
    )
    (plan,) = (
        plan
        for plan in [*write_plans, plan_text(enriched_df)]
        if "search_log.parquet" in plan
    )
    assert plan.count("Join ") == 1
