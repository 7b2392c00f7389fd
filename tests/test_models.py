"""Tests for the models on held-out records, edge-case inputs and minimal training data."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from hearthlake import reports
from hearthlake.models import TRAINING_END
from hearthlake.models.budget import estimate_missing_budget
from hearthlake.models.classifiers import infer_listing_type, score_broker_likeness
from hearthlake.models.forecast import FORECAST_START, forecast, forecast_country_demand
from hearthlake.models.recommend import recommend_areas
from hearthlake.models.segments import segment_visitors
from hearthlake.schema import AMENITIES, LISTING_TYPES
from hearthlake.sql import load_statement
from tests.support import brute_force
from tests.support.made_up import NEW_YEAR, make_log_rows, write_tables
from tests.support.spark import rows_of, run_sql


@pytest.fixture(params=["portal_tables", "awkward_tables"])
def folder(request):
    if request.param == "awkward_tables":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture
def has_signal(folder, portal_tables):
    """Return False for the edge-case tables, whose random data supports only structural checks."""
    return folder == portal_tables


def is_in_training_period(row):
    return row["received_at"].date() < TRAINING_END


def private_records(folder):
    return [
        row
        for row in brute_force.log_records(folder)
        if not brute_force.is_broker_search(row)
    ]


def test_infer_listing_type(spark, folder, has_signal):
    holdout = [
        row
        for row in private_records(folder)
        if not (is_in_training_period(row) and row["listingtype"] in LISTING_TYPES)
    ]
    result = rows_of(infer_listing_type(spark, folder))
    assert sorted(row[:2] for row in result) == sorted(
        (row["record_id"], row["listingtype"]) for row in holdout
    )
    assert all(
        0 <= p <= 1 and predicted == ("rent" if p >= 0.5 else "sale")
        for _, _, p, predicted in result
    )
    if has_signal:
        assert (
            statistics.mean(
                label == predicted
                for _, label, _, predicted in result
                if label in LISTING_TYPES
            )
            >= 0.88
        )


def test_score_broker_likeness(spark, folder, has_signal):
    records = brute_force.log_records(folder)
    holdout = [
        (row["record_id"], brute_force.is_broker_search(row))
        for row in records
        if not is_in_training_period(row)
    ]
    result = rows_of(score_broker_likeness(spark, folder))
    assert sorted(row[:2] for row in result) == sorted(holdout)
    assert all(0 <= score <= 1 for *_, score in result)
    if has_signal:
        broker_scores, non_broker_scores = (
            [score for _, is_broker, score in result if is_broker == label]
            for label in (True, False)
        )
        assert (
            np.sign(np.subtract.outer(broker_scores, non_broker_scores)).mean() + 1
        ) / 2 >= 0.8


def test_estimate_missing_budget(spark, folder, has_signal):
    eligible_records = [
        row for row in private_records(folder) if row["listingtype"] in LISTING_TYPES
    ]
    training_prices, holdout = defaultdict(list), []
    for row in eligible_records:
        if is_in_training_period(row) and (row["pricehigh"] or 0) > 0:
            training_prices[row["listingtype"]].append(row["pricehigh"])
        else:
            holdout.append((row["record_id"], row["listingtype"], row["pricehigh"]))
    result = rows_of(estimate_missing_budget(spark, folder))
    assert sorted(row[:3] for row in result) == sorted(holdout)
    assert all(0 < estimate < math.inf for *_, estimate in result)
    if has_signal:
        medians = {
            listing_type: statistics.median(prices)
            for listing_type, prices in training_prices.items()
        }
        labeled_rows = [row[1:] for row in result if (row[2] or 0) > 0]
        error = sum(
            abs(math.log(estimate / price)) for _, price, estimate in labeled_rows
        )
        assert error <= 0.8 * sum(
            abs(math.log(medians[listing_type] / price))
            for listing_type, price, _ in labeled_rows
        )


def test_segment_visitors(spark, folder, has_signal):
    features_by_user = defaultdict(list)
    for row in brute_force.visitor_records(folder):
        amenity_flags = (row[amenity] is True for amenity in AMENITIES)
        features_by_user[row["user_id"]].append(
            [
                row["listingtype"] == "rent",
                row["category"] == "residential",
                *amenity_flags,
            ]
        )
    users, n_records, rent_shares, segments = map(
        np.array, zip(*rows_of(segment_visitors(spark, folder)))
    )
    features = np.array([np.mean(features_by_user[user], axis=0) for user in users])
    assert sorted(zip(users, n_records)) == sorted(
        (user, len(rows)) for user, rows in features_by_user.items()
    )
    assert np.allclose(rent_shares, features[:, 0])
    assert set(segments) == set(range(5))
    if has_signal:
        centroids = np.array(
            [features[segments == segment].mean(axis=0) for segment in range(5)]
        )
        squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.98
        assert ((features - centroids[segments]) ** 2).sum() <= 0.6 * (
            (features - features.mean(axis=0)) ** 2
        ).sum()


def test_recommend_areas(spark, folder, has_signal):
    training_areas = defaultdict(set)
    holdout_areas = defaultdict(set)
    recommendations = defaultdict(list)
    for row in brute_force.visitor_records(folder):
        if areas := set(row["areaids"] or []) - {None}:
            (training_areas if is_in_training_period(row) else holdout_areas)[
                row["user_id"]
            ] |= areas
    visitor_counts = Counter(
        area for areas in training_areas.values() for area in areas
    )
    for user, *recommendation in sorted(rows_of(recommend_areas(spark, folder))):
        recommendations[user].append(recommendation)

    areas_by_popularity = sorted(
        visitor_counts, key=lambda area: (-visitor_counts[area], area)
    )
    hits = baseline_hits = 0
    assert set(recommendations) <= set(training_areas)
    for user, seen_areas in training_areas.items():
        candidate_areas = [
            area for area in areas_by_popularity if area not in seen_areas
        ]
        ranks, areas, scores = (
            [recommendation[i] for recommendation in recommendations[user]]
            for i in range(3)
        )
        assert ranks == list(range(1, min(10, len(candidate_areas)) + 1))
        assert len(set(areas) & set(candidate_areas)) == len(ranks)
        assert scores == sorted(scores, reverse=True)
        hits += bool(holdout_areas[user] & set(areas))
        baseline_hits += bool(holdout_areas[user] & set(candidate_areas[:10]))
    if has_signal:
        assert hits > 1.8 * baseline_hits


def test_forecast_country_demand(spark, folder, has_signal):
    counts = {
        row[:2]: row[2]
        for row in run_sql(load_statement(reports, "daily_demand_trend"), folder)[1]
    }
    countries = {
        country for (country, day), n in counts.items() if n and day < FORECAST_START
    }
    days = [FORECAST_START + timedelta(days=offset) for offset in range(14)]
    result = rows_of(forecast_country_demand(spark, folder))
    actuals = [
        (country, day, counts.get((country, day), 0))
        for country in countries
        for day in days
    ]
    assert sorted(row[:3] for row in result) == sorted(actuals)
    assert all(0 <= predicted < math.inf for *_, predicted in result)
    if has_signal:
        baseline_days = {
            day: days[offset % 7] - timedelta(days=7) for offset, day in enumerate(days)
        }
        naive_error = sum(
            abs(actual - counts[country, baseline_days[day]])
            for country, day, actual, _ in result
        )
        assert (
            sum(abs(actual - predicted) for *_, actual, predicted in result)
            < 0.9 * naive_error
        )


def test_forecast_extrapolates_trend_with_weekly_seasonality(spark):
    start = date(2024, 3, 4)

    def simulate_demand(t):
        return round((1000 + 5 * t) * (1.3 if t % 7 == 3 else 1))

    history = [
        ("Velmora", start + timedelta(days=t), simulate_demand(t))
        for t in range(-63, 0)
    ]
    result_df = forecast(
        spark.createDataFrame(
            history, "country string, search_day date, n_searches long"
        ),
        start,
        7,
    )
    assert [row[2] for row in sorted(rows_of(result_df))] == pytest.approx(
        [simulate_demand(t) for t in range(7)], rel=0.02
    )


@pytest.mark.parametrize("n_early", [0, 1])
@pytest.mark.parametrize(
    "model",
    [
        infer_listing_type,
        score_broker_likeness,
        estimate_missing_budget,
        segment_visitors,
    ],
)
def test_models_handle_minimal_training_data(spark, tmp_path, model, n_early):
    search = {"user_id": 1, "listingtype": "sale"}
    rows = make_log_rows(
        search | {"received_at": NEW_YEAR.replace(month=5)},
        *[search | {"pricehigh": 500}] * n_early,
    )
    (result,) = rows_of(model(spark, write_tables(tmp_path, search_log=rows)))
    assert [math.isfinite(value) for value in result if isinstance(value, float)] == [
        True
    ]
