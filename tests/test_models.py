"""Evaluate model outputs on holdout data, or compare them with NumPy on the full matrix."""

import math
import statistics
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise, product

import numpy as np
import pytest

from pricelake.models import forecasts, regimes, risk
from pricelake.models.reports import MODEL_QUALITY
from pricelake.queries import learning
from pricelake.schemas import QUOTE_KEY, SERIES_KEY, SERIES_DAY_KEY
from tests import brute_force, odd_dataset
from tests.brute_force import group_by, select_fields
from tests.support import (
    assert_same_rows,
    day,
    collect_dicts,
    create_df,
    metric,
    price_path,
    read_dataset,
    values,
    write_dataset,
)


def read_quality_metrics(lake, model: str) -> dict:
    metrics_df = lake.table(MODEL_QUALITY).read().filter(f"model = '{model}'")
    return dict(values(metrics_df, "measure", "value"))


def test_classifier_separates_bad_and_good_quotes_on_holdout_days(
    spark, sample_dir, lake
):
    tables = read_dataset(sample_dir)
    scored = collect_dicts(learning.classify_bad_quotes(spark, sample_dir, lake))
    keys = sorted(select_fields(row, QUOTE_KEY) for row in tables["silver_prices"])
    assert sorted(select_fields(row, QUOTE_KEY) for row in scored) == keys
    holdout_start = max(key[-1] for key in keys).date() - timedelta(7)
    assert all(
        r["held_out"] == (r["source_timestamp"].date() >= holdout_start) for r in scored
    )
    assert all(0 <= row["bad_score"] <= 1 for row in scored)

    verdicts = sorted(tables["quote_reviews"], key=lambda row: row["review_id"])
    labels = {
        select_fields(row, QUOTE_KEY): row["is_bad"]
        for row in verdicts
        if row["is_bad"] is not None
    }
    holdout_by_label = group_by(
        [row for row in scored if row["held_out"]],
        lambda row: labels.get(select_fields(row, QUOTE_KEY)),
    )
    bad_scores, good_scores = (
        np.array([row["bad_score"] for row in holdout_by_label[label]])
        for label in (True, False)
    )
    assert min(len(bad_scores), len(good_scores)) >= 30
    assert (bad_scores[:, None] > good_scores).mean() >= 0.9
    auc = (1 + np.sign(bad_scores[:, None] - good_scores).mean()) / 2
    assert read_quality_metrics(lake, "bad_quotes") == pytest.approx(
        {"bad": len(bad_scores), "good": len(good_scores), "area_under_roc": auc}
    )


def test_holdout_labels_do_not_affect_scores(spark, tmp_path):
    tables = odd_dataset.tables()
    train_reviews = [
        dict(
            row,
            review_id=1000 + n,
            source_timestamp=row["source_timestamp"] - timedelta(20),
        )
        for n, row in enumerate(tables["quote_reviews"])
    ]
    tables["silver_prices"] += {
        select_fields(row, QUOTE_KEY): row for row in train_reviews
    }.values()
    flipped_reviews = [
        {**row, "is_bad": not row["is_bad"]} for row in tables["quote_reviews"][5:]
    ]
    original_dir, flipped_dir = (
        write_dataset(
            tmp_path / name,
            **tables | {"quote_reviews": train_reviews + holdout_reviews},
        )
        for name, holdout_reviews in [
            ("one", tables["quote_reviews"]),
            ("other", flipped_reviews),
        ]
    )
    scores = values(learning.classify_bad_quotes(spark, original_dir))
    assert scores == values(learning.classify_bad_quotes(spark, flipped_dir))


def test_extreme_prices_score_as_bad_without_training_labels(spark, odd_dir):
    prices = {
        select_fields(row, QUOTE_KEY): row["price"]
        for row in read_dataset(odd_dir)["silver_prices"]
    }
    scored = collect_dicts(learning.classify_bad_quotes(spark, odd_dir))
    by_magnitude = group_by(
        scored, lambda row: prices[select_fields(row, QUOTE_KEY)] > 10**9
    )
    normal_score, extreme_score = (
        statistics.median(r["bad_score"] for r in by_magnitude[k])
        for k in (False, True)
    )
    assert 0 <= normal_score < 0.5 < extreme_score <= 1


def get_test_rows_with_lag(rows, column):
    """Return (value, previous day's value) by key for the last 14 days, where both are non-null."""
    values_by_key = {
        select_fields(row, SERIES_DAY_KEY): row[column]
        for row in rows
        if row[column] is not None
    }
    test_start = max(row["metric_date"] for row in rows) - timedelta(13)
    return {
        key: (value, values_by_key[previous_key])
        for key, value in values_by_key.items()
        if key[0] >= test_start
        and (previous_key := (key[0] - timedelta(1), *key[1:])) in values_by_key
    }


def test_volatility_forecast_beats_naive_baseline(spark, data_dir, lake):
    expected = get_test_rows_with_lag(
        read_dataset(data_dir)["gold_metrics"], "volatility_pct"
    )
    forecast_df = learning.forecast_volatility(spark, data_dir, lake)
    rows = collect_dicts(forecast_df)
    assert {
        select_fields(r, SERIES_DAY_KEY): (r["actual_pct"], r["previous_pct"])
        for r in rows
    } == expected
    assert all(0 <= row["forecast_pct"] < math.inf for row in rows)

    forecast_mae = statistics.fmean(
        abs(float(r["actual_pct"]) - r["forecast_pct"]) for r in rows
    )
    baseline_mae = statistics.fmean(
        abs(r["actual_pct"] - r["previous_pct"]) for r in rows
    )
    assert forecast_mae <= 0.97 * baseline_mae
    assert read_quality_metrics(lake, "volatility") == pytest.approx(
        {
            "rows": len(expected),
            "forecast_error": forecast_mae,
            "repeating_error": baseline_mae,
        }
    )


def test_price_band_is_calibrated_and_narrow(spark, data_dir, lake):
    priced_rows = [
        row
        for row in read_dataset(data_dir)["gold_metrics"]
        if (row["avg_price"] or 0) > 0
    ]
    expected = get_test_rows_with_lag(priced_rows, "avg_price")
    bands_df = learning.forecast_price_band(spark, data_dir, lake)
    rows = collect_dicts(bands_df)
    assert {
        select_fields(r, SERIES_DAY_KEY): (r["avg_price"], r["previous_price"])
        for r in rows
    } == expected
    assert all(0 < row["lower_price"] <= row["upper_price"] < math.inf for row in rows)

    within_band = [
        row["lower_price"] <= row["avg_price"] <= row["upper_price"] for row in rows
    ]
    coverage = statistics.fmean(within_band)
    mean_log_width = statistics.fmean(
        math.log(r["upper_price"] / r["lower_price"]) for r in rows
    )
    mean_abs_return = statistics.fmean(
        abs(math.log(r["avg_price"] / r["previous_price"])) for r in rows
    )
    assert 0.8 <= coverage <= 0.97
    assert mean_log_width <= 6 * mean_abs_return
    assert read_quality_metrics(lake, "price_band") == pytest.approx(
        {
            "rows": len(expected),
            "coverage": coverage,
            "mean_width": mean_log_width,
            "mean_move": mean_abs_return,
        }
    )


@pytest.mark.parametrize(
    ("forecast", "columns"),
    [
        (forecasts.forecast_volatility, ["forecast_pct"]),
        (forecasts.forecast_price_band, ["lower_price", "upper_price"]),
    ],
)
class TestForecasts:
    def test_does_not_leak_same_day_or_future_data(self, spark, forecast, columns):
        def forecast_through_day_35(factor):
            rows = [
                metric(
                    n, value * (factor if n >= 35 else 1), volatility_pct=Decimal(value)
                )
                | ({"volatility_pct": Decimal(value * factor)} if n >= 35 else {})
                for n, value in enumerate(10 + n * n % 7 for n in range(40))
            ]
            result_df = forecast(create_df(spark, "gold_metrics", rows))
            return collect_dicts(
                result_df.filter(result_df.metric_date <= day(35)).select(
                    *SERIES_DAY_KEY, *columns
                )
            )

        assert_same_rows(forecast_through_day_35(1), forecast_through_day_35(3))

    def test_returns_forecasts_when_history_is_too_short_to_train(
        self, spark, forecast, columns
    ):
        rows = [metric(n, 10, volatility_pct=Decimal(2)) for n in (1, 2)]
        [prediction] = values(
            forecast(create_df(spark, "gold_metrics", rows)), *columns
        )
        assert all(1 < value < 11 for value in prediction)


def test_clusters_are_compact_and_non_empty(spark, sample_dir):
    returns = brute_force.usd_returns(read_dataset(sample_dir)["gold_metrics"])
    feature_cols = ["return_sd", "worst_return", "best_return"]
    expected = [
        dict(zip(feature_cols, [statistics.stdev(r), min(r), max(r)]), coin_id=coin)
        for coin, by_day in returns.items()
        if len(r := list(by_day.values())) >= 30
    ]
    rows = collect_dicts(learning.cluster_coins(spark, sample_dir))
    clusters = np.array([row.pop("cluster") for row in rows])
    assert_same_rows(rows, expected)
    assert set(clusters) == {0, 1, 2, 3}

    points = np.array([select_fields(row, feature_cols) for row in rows])
    points = (points - points.mean(0)) / points.std(0)
    centroids = np.array([points[clusters == cluster].mean(0) for cluster in range(4)])
    assert ((points - centroids[clusters]) ** 2).sum() <= (points**2).sum() / 2
    assert (
        ((points[:, None] - centroids) ** 2).sum(2).argmin(1) == clusters
    ).mean() >= 0.95


@pytest.mark.parametrize(
    "sizes",
    [
        [0.01] * 3,
        [0.01, 0.02],
        [0.01] * 40 + [0.02, 0.03, 0.5],
        [0.01, 0.0100001, 0.0101, 0.5],
    ],
)
def test_identical_coins_share_a_cluster_and_distinct_coins_do_not(spark, sizes):
    paths = [price_path(f"c{n:02}", [size, -size] * 15) for n, size in enumerate(sizes)]
    rows = [row for path in paths for row in path]
    clusters = values(
        risk.cluster_coins(create_df(spark, "gold_metrics", rows)), "coin_id", "cluster"
    )
    pairs = {(size, cluster) for size, (_, cluster) in zip(sizes, clusters)}
    assert len(pairs) == len(set(sizes)) == len({cluster for _, cluster in clusters})


def test_factors_are_the_leading_singular_vectors(spark, data_dir):
    returns = brute_force.usd_returns(read_dataset(data_dir)["gold_metrics"])
    dates = sorted({date for by_day in returns.values() for date in by_day})
    matrix = np.array(
        [[by_day.get(date, 0) for date in dates] for by_day in returns.values()]
    )
    _, singular_values, singular_vectors = np.linalg.svd(matrix, full_matrices=False)

    rows = values(learning.market_factors(spark, data_dir))
    assert [row[:2] for row in rows] == list(product([1, 2, 3], dates))
    loadings, variance_ratios = np.array([row[2:] for row in rows]).T.reshape(2, 3, -1)
    assert np.abs(loadings @ singular_vectors[:3].T) == pytest.approx(
        np.eye(3), abs=1e-8
    )
    assert variance_ratios[:, 0] == pytest.approx(
        singular_values[:3] ** 2 / (matrix**2).sum()
    )


@pytest.mark.parametrize(
    ("returns", "factors"), [([0.1, -0.2, 0.05, 0.3], {1}), ([0, 0, 0], set())]
)
def test_factor_count_does_not_exceed_matrix_rank(spark, returns, factors):
    gold_df = create_df(
        spark, "gold_metrics", price_path("oak", returns) + price_path("elm", returns)
    )
    assert {
        factor for (factor,) in values(risk.market_factors(gold_df), "factor")
    } == factors


def test_detects_synthetic_regimes_and_their_start_dates(spark):
    calm = [0.01, -0.01] * 15
    trending = [0.025, 0.015] * 10
    turbulent = [0.09, -0.09] * 8
    rows = price_path("oak", calm + trending + calm[::-1] + turbulent) + price_path(
        "peg", [0] * 20
    )
    rows += [metric(1, 5, "new")]
    periods_df = regimes.detect_market_regimes(create_df(spark, "gold_metrics", rows))
    assert values(
        periods_df, "coin_id", "spell_no", "previous_regime", "regime", "start_date"
    ) == [
        ("new", 1, None, "calm", day(1)),
        ("oak", 1, None, "calm", day(0)),
        ("oak", 2, "calm", "trending", day(31)),
        ("oak", 3, "trending", "calm", day(51)),
        ("oak", 4, "calm", "turbulent", day(81)),
        ("peg", 1, None, "calm", day(0)),
    ]


def test_regime_periods_cover_each_priced_day_exactly_once(spark, data_dir):
    priced_rows = [
        row
        for row in read_dataset(data_dir)["gold_metrics"]
        if (row["avg_price"] or 0) > 0
    ]
    histories = group_by(priced_rows, lambda row: select_fields(row, SERIES_KEY))
    detected = collect_dicts(learning.detect_market_regimes(spark, data_dir))
    periods_by_series = group_by(detected, lambda row: select_fields(row, SERIES_KEY))
    assert periods_by_series.keys() == histories.keys()
    for series, periods in periods_by_series.items():
        dates = sorted(row["metric_date"] for row in histories[series])
        for period in sorted(periods, key=lambda row: row["spell_no"]):
            period_dates = dates[: period["day_count"]]
            dates = dates[period["day_count"] :]
            assert (period_dates[0], period_dates[-1]) == (
                period["start_date"],
                period["end_date"],
            )
            previous_state = period["previous_regime"], period["previous_direction"]
            assert previous_state != (period["regime"], period["direction"])
        assert not dates


def test_viterbi_finds_most_likely_state_sequence():
    def log_likelihood(returns, path):
        emission_log_probs = [
            -0.5 * ((value - mean) / stddev) ** 2 - math.log(stddev)
            for value, (_, mean, stddev) in zip(
                returns, (regimes.STATES[state] for state in path)
            )
        ]
        return np.nansum(emission_log_probs) - sum(a != b for a, b in pairwise(path))

    series = np.random.default_rng(3).normal(0, 2, (12, 5))
    series[::3, 2] = np.nan
    for returns, path in zip(series, regimes.viterbi_decode(series, switch_cost=1)):
        best_score = max(
            log_likelihood(returns, candidate)
            for candidate in product(range(4), repeat=5)
        )
        assert log_likelihood(returns, path) == pytest.approx(best_score)
