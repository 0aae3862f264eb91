"""Boundary tests for report thresholds, with hand-computed expected values."""

from datetime import timedelta
from decimal import Decimal

import pytest

from pricelake.analytics import (
    anomalies,
    api_service,
    consensus,
    deliveries,
    market,
    prices,
)
from tests.support import (
    at,
    attempt,
    delivery,
    create_df,
    metric,
    price_path,
    quote,
    source,
    update,
    values,
)

ONE_MICROSECOND = timedelta(microseconds=1)


def silver(spark, rows):
    return create_df(spark, "silver_prices", rows)


def make_silver_with_distinct_sources(spark, price_strings):
    return silver(
        spark,
        [quote(price, at(1), name=f"s{n}") for n, price in enumerate(price_strings)],
    )


def test_quote_exactly_ten_mads_from_median_is_not_an_outlier(spark):
    quotes_df = make_silver_with_distinct_sources(
        spark, ["-0.7", "0.2", "0.3", "0.3", "0.3", "0.4", "1.3000000001"]
    )
    outliers = values(
        anomalies.outlier_quotes(quotes_df), "price", "median_price", "mad"
    )
    assert outliers == [(Decimal("1.3000000001"), 0.3, 0.1)]


def test_close_exactly_one_percent_from_consensus_counts_as_agreeing(spark):
    quotes_df = make_silver_with_distinct_sources(
        spark, ["0.297", "0.2999", "0.3001", "0.3030000001", "0", "-1"]
    )
    result_df = consensus.consensus_price(quotes_df)
    assert values(result_df, "consensus", "source_count", "agreeing_count") == [
        (0.3, 4, 3)
    ]


def test_frozen_quotes_require_24_hours_across_dst_change(spark):
    full_day_run = [quote(1, time) for time in (at(9), at(10, 0), at(10))]
    short_run = [
        quote(1, time, "elm") for time in (at(9), at(10, 0), at(10) - ONE_MICROSECOND)
    ]
    result_df = anomalies.frozen_quotes(
        silver(spark, [*full_day_run, *short_run, quote(2, at(11))])
    )
    assert values(result_df, "coin_id", "quote_count", "ongoing") == [("oak", 3, False)]


def test_rate_limit_window_excludes_attempt_exactly_one_minute_old(spark):
    offsets = [
        timedelta(0),
        ONE_MICROSECOND,
        timedelta(seconds=60),
        timedelta(seconds=60),
    ]
    attempts = [
        attempt("north", "", ordinal=n, received_at=at(1) + t)
        for n, t in enumerate(offsets)
    ]
    limited_source = source("north", rate_limit={"requests_per_minute": 2})
    result_df = api_service.rate_limit_audit(
        create_df(spark, "api_responses", attempts + attempts),
        create_df(spark, "source_catalog", [limited_source]),
    )
    assert values(result_df) == [("north", 2, 3, at(1) + offsets[-1], 2)]


def test_source_becomes_stale_at_one_day_plus_one_second(spark):
    ages = {"east": 86_400.999999, "north": 0, "west": 86_401}
    quotes = [
        quote(1, at(10) - timedelta(seconds=age), name=name)
        for name, age in ages.items()
    ]
    catalog_df = create_df(
        spark, "source_catalog", [source(name) for name in ("east", "south", "west")]
    )
    result_df = deliveries.source_freshness(catalog_df, silver(spark, quotes))
    assert values(result_df, "source_name", "age_seconds", "state") == [
        ("east", 86_400, "fresh"),
        ("north", 0, "uncatalogued"),
        ("south", None, "silent"),
        ("west", 86_401, "stale"),
    ]


def test_negative_delivery_delay_is_rounded_down(spark):
    early_delivery_df = create_df(
        spark,
        "landed_payloads",
        [delivery(1, "north", "{}", landed_at=at(1) - ONE_MICROSECOND)],
    )
    assert values(
        deliveries.extraction_lag(early_delivery_df), "max_delay_seconds"
    ) == [(-1,)]


def test_as_of_join_matches_strictly_earlier_quotes_with_unbounded_lookback(spark):
    quotes = [
        quote(1, at(-900), name="west"),
        quote(2, at(-900), name="east"),
        quote(3, at(5)),
    ]
    times = [at(5), at(5) + ONE_MICROSECOND, None]
    updates_df = create_df(
        spark, "price_updates", [update(n, 9.0, time) for n, time in enumerate(times)]
    )
    result_df = prices.prices_as_of(updates_df, silver(spark, quotes))
    assert values(result_df, "update_id", "prior_price") == [(0, 2), (1, 3), (2, None)]


def test_top_movers_breaks_ties_by_code_point_not_utf16_code_unit(spark):
    rows = [
        metric(1, 1, coin, daily_change_pct=Decimal(5)) for coin in ("🪙", "￮", "z")
    ]
    result_df = market.top_movers(create_df(spark, "gold_metrics", rows), places=2)
    assert values(result_df, "place", "coin_id") == [(1, "z"), (2, "￮")]


def test_constant_returns_give_zero_or_null_beta_and_null_correlation(spark):
    steady_rows = [metric(n, Decimal(3**n).scaleb(-10), "steady") for n in range(21)]
    volatile_rows = price_path("moving", [0.1, -0.05] * 10)
    actual = values(
        market.market_beta(
            create_df(spark, "gold_metrics", steady_rows + volatile_rows)
        )
    )
    assert actual == [
        ("moving", 20, pytest.approx(2), pytest.approx(1)),
        ("steady", 20, 0, None),
    ]
    steady_only_df = market.market_beta(create_df(spark, "gold_metrics", steady_rows))
    assert values(steady_only_df) == [("steady", 20, None, None)]
