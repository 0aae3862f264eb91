"""Tests that sketches, sampling and similarity search stay within their documented error bounds."""

import math
from collections import Counter
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest

from pricelake.analytics import aliases, anomalies, clipping, sketches
from pricelake.queries import markets, quality, quotes
from pricelake.schemas import QUOTE_KEY, SERIES_KEY, SERIES_DAY_KEY
from tests import brute_force
from tests.brute_force import group_by, select_fields, series_day
from tests.support import (
    at,
    collect_dicts,
    create_df,
    price_path,
    quote,
    read_dataset,
    source,
    values,
)


@pytest.mark.parametrize("hot_from", [10**6, 12])
def test_approx_quantiles_are_input_prices_within_rank_tolerance(
    spark, data_dir, max_group_rows, hot_from
):
    max_group_rows(hot_from)
    groups = group_by(read_dataset(data_dir)["silver_prices"], series_day)
    rows = collect_dicts(quotes.approx_price_quantiles(spark, data_dir))
    assert sorted(select_fields(row, SERIES_DAY_KEY) for row in rows) == sorted(groups)
    for row in rows:
        prices = sorted(
            quote["price"] for quote in groups[select_fields(row, SERIES_DAY_KEY)]
        )
        assert row["quote_count"] == len(prices)
        for column, quantile in [("p05", 0.05), ("p50", 0.5), ("p95", 0.95)]:
            min_rank = max(math.floor((quantile - 0.01) * len(prices)), 1)
            assert (
                row[column]
                in prices[min_rank - 1 : math.ceil((quantile + 0.01) * len(prices))]
            )


@pytest.mark.parametrize(
    "query", [quotes.approx_price_quantiles, quotes.clipped_daily_average]
)
def test_results_do_not_depend_on_hot_group_threshold(
    spark, odd_dir, max_group_rows, query
):
    baseline = values(query(spark, odd_dir))
    max_group_rows(12)
    assert values(query(spark, odd_dir)) == baseline


@pytest.mark.parametrize("hot_from", [250_000, 12])
def test_clipping_uses_full_decimal_precision_for_large_prices(
    spark, max_group_rows, hot_from
):
    max_group_rows(hot_from)
    prices = [5_000_000] * 20 + ["5000000.0000000001"]
    silver_df = create_df(
        spark, "silver_prices", [quote(p, at(1, n)) for n, p in enumerate(prices)]
    )
    actual = values(
        clipping.clipped_daily_average(silver_df), "kept_count", "rounds", "clipped_avg"
    )
    assert actual == [(20, 1, 5_000_000)]


def test_approx_active_coins_is_close_to_exact_distinct_counts(spark, data_dir):
    silver_rows = read_dataset(data_dir)["silver_prices"]
    groups = group_by(
        silver_rows, lambda row: (row["source_timestamp"].date(), row["vs_currency"])
    )
    rows = values(quotes.approx_active_coins(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        (*key, len(group)) for key, group in groups.items()
    )
    for date, currency, _, *estimates in rows:
        for window_days, estimate in zip((1, 7), estimates):
            keys = [
                (date - timedelta(offset), currency) for offset in range(window_days)
            ]
            coins = {row["coin_id"] for key in keys for row in groups.get(key, [])}
            assert estimate == pytest.approx(len(coins), rel=0.05)


def test_approx_active_coins_is_accurate_at_high_cardinality(spark):
    silver_df = spark.range(300_000).selectExpr(
        "string(id % 200000) as coin_id",
        "'USD' as vs_currency",
        "timestampadd(day, id div 150000, timestamp_ntz'2024-03-01') as source_timestamp",
    )
    actual = values(sketches.approx_active_coins(sketches.summarize_coins(silver_df)))
    assert [count for row in actual for count in row[3:]] == pytest.approx(
        [150_000, 150_000, 150_000, 200_000], rel=0.05
    )


def assert_finds_heavy_hitters(actual, exact_counts):
    total = exact_counts.total()
    assert {row[:2] for row in actual} >= {
        key for key in exact_counts if exact_counts[key] * 200 >= total
    }
    assert len({row[:2] for row in actual}) == len(actual) > 0
    for coin, currency, estimate, reported_total in actual:
        assert reported_total == total
        assert exact_counts[coin, currency] >= 0.0045 * total
        assert 0 <= estimate - exact_counts[coin, currency] <= 0.0005 * total


def test_most_quoted_series_includes_all_heavy_hitters(spark, data_dir):
    counts = Counter(
        select_fields(row, SERIES_KEY)
        for row in read_dataset(data_dir)["silver_prices"]
    )
    actual = values(quotes.approx_most_quoted_series(spark, data_dir))
    assert_finds_heavy_hitters(actual, counts)
    # The sketch is exact when there are fewer series than counters.
    heavy_hitters = [
        (*key, count) for key, count in counts.items() if count * 200 >= counts.total()
    ]
    assert [row[:3] for row in actual] == sorted(heavy_hitters)


def test_most_quoted_series_finds_heavy_hitters_with_more_series_than_counters(spark):
    coin_expr = (
        "case when id % 200 = 0 then '1:a' when id < 3000 then '' else string(id) end"
    )
    silver_df = spark.range(0, 400_000, 1, 5).selectExpr(
        f"{coin_expr} as coin_id", "'2:' as vs_currency"
    )
    actual = values(sketches.approx_most_quoted_series(silver_df))
    assert_finds_heavy_hitters(
        actual,
        Counter(select_fields(row, SERIES_KEY) for row in collect_dicts(silver_df)),
    )


def test_sample_covers_every_stratum_without_bias(spark, data_dir):
    def get_stratum(row):
        return row["source_name"], row["source_timestamp"].date()

    silver_rows = read_dataset(data_dir)["silver_prices"]
    stratum_sizes = Counter(map(get_stratum, silver_rows))
    sample = collect_dicts(quality.sample_quotes_for_review(spark, data_dir))
    assert Counter(map(get_stratum, sample)) == {
        key: min(size, 3) for key, size in stratum_sizes.items()
    }
    assert all(row["stratum_size"] == stratum_sizes[get_stratum(row)] for row in sample)
    columns = [*QUOTE_KEY, "price"]
    assert Counter(select_fields(r, columns) for r in sample) <= Counter(
        select_fields(r, columns) for r in silver_rows
    )

    for column in ("vs_currency", "coin_id"):
        [(most_common, _)] = Counter(row[column] for row in silver_rows).most_common(1)
        expected_count = sum(
            min(3 / stratum_sizes[get_stratum(r)], 1)
            for r in silver_rows
            if r[column] == most_common
        )
        sampled_count = sum(row[column] == most_common for row in sample)
        assert abs(sampled_count - expected_count) <= 5 * math.sqrt(expected_count) + 3


def test_sample_depends_on_seed_and_not_row_order(spark):
    rows = [quote(n, at(1, n / 10)) for n in range(100)]

    def draw_sample(rows, seed):
        silver_df = create_df(spark, "silver_prices", rows)
        return values(anomalies.sample_quotes_for_review(silver_df, seed=seed))

    assert draw_sample(rows, 0) == draw_sample(rows[::-1], 0) != draw_sample(rows, 1)


def assert_finds_correlated_pairs(actual, gold_rows):
    returns = brute_force.usd_returns(gold_rows)
    eligible_returns = {
        c: r for c, r in returns.items() if sum(map(bool, r.values())) >= 30
    }
    expected = {}
    for a, b in combinations(sorted(eligible_returns), 2):
        dot = sum(
            value * eligible_returns[b].get(date, 0)
            for date, value in eligible_returns[a].items()
        )
        cosine = (
            dot
            / math.hypot(*eligible_returns[a].values())
            / math.hypot(*eligible_returns[b].values())
        )
        if cosine >= 0.9:
            expected[a, b] = cosine
    assert expected
    assert len({row[:2] for row in actual}) == len(actual) >= 0.98 * len(expected)
    assert [row[2] for row in actual] == pytest.approx(
        [expected[row[:2]] for row in actual]
    )


def test_similar_pairs_match_brute_force_on_sample_dataset(spark, sample_dir):
    actual = values(markets.similar_coin_pairs(spark, sample_dir))
    assert_finds_correlated_pairs(actual, read_dataset(sample_dir)["gold_metrics"])


def test_near_duplicate_series_are_compared_across_all_blocks(spark):
    rng = np.random.default_rng(5)
    base_returns = rng.normal(0, 0.03, 40)
    rows = (
        price_path("🪙", base_returns)
        + price_path("\uffee", base_returns)
        + price_path("short", base_returns[:29])
    )
    for n in range(60):
        noise_std = [0, 0.011, 0.1][n % 3]
        rows += price_path(f"c{n}", base_returns + rng.normal(0, noise_std, 40))
    actual = values(
        aliases.similar_coin_pairs(create_df(spark, "gold_metrics", rows), block_size=8)
    )
    assert_finds_correlated_pairs(actual, rows)


def test_aliases_are_grouped_transitively_across_long_chain(spark):
    coin_ids = [f"c{n * 37 % 101:03}" for n in range(101)]
    alias_chain = [
        {"id": c, "symbol": f"S{n + offset}"}
        for n, c in enumerate(coin_ids)
        for offset in (0, 1)
    ]
    sources = [source("north", coins_to_track=alias_chain), source("east")]
    catalog_df = create_df(spark, "source_catalog", sources)
    expected = [(coin, "c000", 101) for coin in sorted(coin_ids)] + [("oak", "oak", 1)]
    assert values(aliases.link_coin_aliases(catalog_df)) == expected
