"""Tests that estimates stay within their error bounds and sampling is uniform and deterministic."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from hearthlake.reports import estimates
from tests.support import brute_force
from tests.support.made_up import make_log_rows, make_place, write_tables
from tests.support.spark import rows_of


@pytest.fixture(params=["portal_tables", "awkward_tables"])
def folder(request):
    if request.param == "awkward_tables":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def explode_by_country(folder, records):
    country_by_area = brute_force.countries(brute_force.table(folder, "geography"))
    return [
        (country, row)
        for row in records
        for country in {country_by_area.get(area) for area in row["areaids"] or []}
        - {None}
    ]


def get_area_ids(row):
    return set(row["areaids"] or []) - {None}


def test_visitor_reach(spark, folder, tmp_path):
    visitors = defaultdict(set)
    for country, row in explode_by_country(folder, brute_force.visitor_records(folder)):
        visitors[country, row["received_at"].date()].add(row["user_id"])
    result = rows_of(estimates.approx_visitor_reach(spark, folder, str(tmp_path)))
    assert sorted(row[:2] for row in result) == sorted(visitors)
    for country, day, daily_reach, trailing_reach in result:
        trailing_visitors = set().union(
            *(
                visitors.get((country, day - timedelta(days=offset)), ())
                for offset in range(28)
            )
        )
        assert daily_reach == pytest.approx(
            len(visitors[country, day]), rel=0.05, abs=2
        )
        assert trailing_reach == pytest.approx(len(trailing_visitors), rel=0.05, abs=2)
    assert (
        rows_of(
            estimates.trailing_reach(
                spark.read.parquet(str(tmp_path / "visitor_sketches"))
            )
        )
        == result
    )


def test_budget_quantiles(spark, folder):
    budgets = defaultdict(list)
    for row in brute_force.private_searches(brute_force.log_records(folder)):
        if row["listingtype"] in ("sale", "rent") and (row["pricehigh"] or 0) > 0:
            for area in get_area_ids(row):
                budgets[area, row["listingtype"]].append(row["pricehigh"])
    result = rows_of(estimates.approx_area_budget_quantiles(spark, folder))
    assert sorted(row[:3] for row in result) == sorted(
        (*key, len(prices)) for key, prices in budgets.items()
    )
    for area, listing_type, n, *quantiles in result:
        prices = budgets[area, listing_type]
        for probability, quantile in zip((0.1, 0.5, 0.9), quantiles):
            assert quantile in prices
            assert (
                sum(price <= quantile for price in prices) >= (probability - 0.01) * n
            )
            assert sum(price < quantile for price in prices) <= (probability + 0.01) * n


def test_budget_quantiles_preserve_large_integer_precision(spark, tmp_path):
    prices = [2**53 + 1, 10**18 - 1, 2**63 - 1]
    rows = make_log_rows(
        *(
            {"areaids": [area], "listingtype": "sale", "pricehigh": price}
            for area, price in enumerate(prices)
        )
    )
    result_df = estimates.approx_area_budget_quantiles(
        spark, write_tables(tmp_path, search_log=rows)
    )
    assert rows_of(result_df) == [
        (area, "sale", 1, price, price, price) for area, price in enumerate(prices)
    ]


def test_frequent_searches(spark, folder):
    rows = brute_force.table(folder, "search_log")
    exact_counts = Counter(
        (area, row["listingtype"], row["category"])
        for row in rows
        for area in get_area_ids(row)
    )
    approx_counts = {
        row[:3]: row[3]
        for row in rows_of(estimates.approx_frequent_searches(spark, folder))
    }
    assert {
        key for key, n in exact_counts.items() if n >= 0.002 * exact_counts.total()
    } <= set(approx_counts)
    for key, estimate in approx_counts.items():
        assert exact_counts[key] >= 0.001 * exact_counts.total()
        assert abs(estimate - exact_counts[key]) <= 0.001 * exact_counts.total()


def test_sample_sizes_and_weights(spark, folder):
    private_records = [
        row
        for row in brute_force.log_records(folder)
        if not brute_force.is_broker_search(row)
    ]
    country_records = explode_by_country(folder, private_records)
    population = {
        (country, row["record_id"], row["date"], row["listingtype"])
        for country, row in country_records
    }
    stratum_sizes = Counter(record[0] for record in population)
    sample = rows_of(estimates.sample_searches_by_country(spark, folder))
    assert len(set(sample)) == len(sample)
    assert Counter(row[0] for row in sample) == {
        country: min(n, 100) for country, n in stratum_sizes.items()
    }
    for *record, n_population, weight in sample:
        assert tuple(record) in population
        assert (n_population, weight) == (
            stratum_sizes[record[0]],
            n_population / min(n_population, 100),
        )


def test_sample_is_uniform_and_ignores_row_order_and_duplicates(
    spark, tmp_path_factory
):
    def sample_record_ids(rows, **options):
        tables_dir = write_tables(
            tmp_path_factory.mktemp("sample"),
            search_log=rows,
            geography=[make_place(1, 0, "Velmora")],
        )
        return [
            row[1]
            for row in rows_of(
                estimates.sample_searches_by_country(spark, tables_dir, **options)
            )
        ]

    rows = make_log_rows(*[{"areaids": [1]}] * 4000)
    sample = sample_record_ids(rows)
    assert sample == sample_record_ids(random.Random(1).sample(rows + rows[:900], 4900))
    assert sample != sample_record_ids(rows, seed=43)
    assert min(Counter(record_id // 1000 for record_id in sample).values()) >= 12
