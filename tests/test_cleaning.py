"""Unit tests for the load's cleaning and enrichment rules, using small handwritten inputs."""

from datetime import date, datetime

import pytest

from hearthlake.errors import DataError
from hearthlake.functions.ids import distinct_ids, format_id_list, parse_id
from hearthlake.functions.times import search_day, search_time
from hearthlake.operators.cleaning import clean_searches, drop_brokers, drop_empty
from hearthlake.operators.enrichment import enrich
from hearthlake.operators.filling import FILLED_BOUNDS, fill_bounds
from hearthlake.operators.places import resolve_hierarchy
from hearthlake.schema import CLEAN_FIELDS
from tests.support.made_up import HIGHEST, LOWEST, make_df, make_log_rows, make_place
from tests.support.spark import assert_same_rows, rows_of, settings


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "legacy"])
def ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def make_log_df(spark, *searches):
    return make_df(spark, "search_log", make_log_rows(*searches))


def test_deduplication_is_sensitive_to_array_order(spark):
    cleaned_df = clean_searches(
        make_log_df(
            spark,
            {"areaids": [1, 2]},
            {"areaids": [2, 1]},
            {"areaids": [1, 2], "user_id": 7},
        )
    )
    assert cleaned_df.columns == list(CLEAN_FIELDS)
    assert rows_of(cleaned_df.select("areaids")) == [([1, 2],), ([2, 1],)]


def test_searches_differing_only_in_dropped_column_are_not_deduplicated(spark):
    assert (
        clean_searches(
            make_log_df(spark, {"garage": True}, {"garage": True, "brokerids": []})
        ).count()
        == 2
    )


def test_drop_empty_keeps_search_with_empty_array(spark):
    assert rows_of(
        drop_empty(make_log_df(spark, {"user_id": 7}, {"areaids": []})).select(
            "record_id"
        )
    ) == [(1,)]


def test_drops_rows_with_brokerid_or_nonempty_brokerids(spark):
    df = make_log_df(
        spark,
        {},
        {"brokerids": []},
        {"brokerids": [5]},
        {"brokerids": [None]},
        {"brokerid": 0},
    )
    assert rows_of(drop_brokers(df).select("record_id")) == [(0,), (1,)]


def test_prices_are_filled_for_exact_listing_types_only(spark):
    df = make_log_df(
        spark,
        *(
            {"listingtype": listingtype}
            for listingtype in ("sale", "rent", "Sale", None)
        ),
    )
    expected = [
        ("sale", 998, 99999999, 3, 99999999),
        ("rent", 9, 999999, 3, 99999999),
        ("Sale", None, None, 3, 99999999),
        (None, None, None, 3, 99999999),
    ]
    assert_same_rows(fill_bounds(df).select("listingtype", *FILLED_BOUNDS), expected)
    assert rows_of(fill_bounds(fill_bounds(df))) == rows_of(fill_bounds(df))


def test_fill_bounds_preserves_non_null_values(spark):
    df = make_log_df(
        spark,
        {
            "listingtype": "sale",
            "pricelow": 0,
            "pricehigh": -1,
            "livingarealow": 0,
            "livingareahigh": 1,
        },
    )
    assert rows_of(fill_bounds(df)) == rows_of(df)


def test_fill_bounds_rejects_string_columns(spark):
    df = make_log_df(spark, {})
    with pytest.raises(DataError, match="pricelow"):
        fill_bounds(df.withColumn("pricelow", df.category))


@pytest.mark.parametrize("keep_empty", [False, True])
def test_enrichment_keeps_duplicate_null_and_unknown_areas(spark, keep_empty):
    places = resolve_hierarchy(
        make_df(spark, "geography", [make_place(1, 0, "Velmora"), make_place(7, 1)])
    )
    df = make_log_df(spark, {"areaids": [7, 7, None, 99]}, {"areaids": []}, {})
    expected = [(0, 7, "Velmora"), (0, 7, "Velmora"), (0, None, None), (0, 99, None)]
    expected += [(1, None, None), (2, None, None)] if keep_empty else []
    assert_same_rows(
        enrich(df, places, keep_empty).select("record_id", "areaid", "country"),
        expected,
    )


def test_parse_id_handles_valid_and_malformed_strings(spark):
    expected_ids = {
        " 12": 12,
        "+012 ": 12,
        "12.": 12,
        "-12.00": -12,
        str(HIGHEST): HIGHEST,
        f"{LOWEST}.0": LOWEST,
    }
    expected_ids |= {"0" * 30 + "7": 7}
    expected_ids |= dict.fromkeys(
        ["", "12.5", "1,200", "x12", "1e3", "12\n", "١٢", str(2**63), None]
    )
    df = spark.createDataFrame([(text,) for text in expected_ids], "text string")
    assert_same_rows(df.withColumn("id", parse_id("text")), expected_ids.items())


def test_formats_and_deduplicates_id_lists(spark):
    df = spark.createDataFrame(
        [([2, None, 2, 1],), ([],), (None,)], "ids array<bigint>"
    )
    expected = [("[2,null,2,1]", [2, 1]), ("[]", []), (None, None)]
    assert_same_rows(df.select(format_id_list("ids"), distinct_ids("ids")), expected)


def test_parses_only_valid_timestamps_in_exact_format(spark):
    valid = [
        "2024-02-29 23:59:59",
        "2024-03-10 02:30:00",
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
    ]
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "0000-01-01 00:00:00",
        "2024-01-01",
    ]
    invalid += [
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00\n",
        " 2024-01-01 00:00:00",
        "2024-1-01 00:00:00",
        "",
        None,
    ]
    df = spark.createDataFrame([(text,) for text in valid + invalid], "date string")
    expected = [
        (text, datetime.fromisoformat(text), date.fromisoformat(text[:10]))
        for text in valid
    ]
    expected += [(text, None, None) for text in invalid]
    assert_same_rows(df.select("date", search_time(), search_day()), expected)
