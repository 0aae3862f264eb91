from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricelake.analytics import series
from pricelake.functions.prices import ratio_sort_key
from pricelake.operators.daily_metrics import daily_metrics, daily_price_stats
from pricelake.schemas import PRICE
from tests import brute_force
from tests.support import (
    assert_same_rows,
    at,
    day,
    collect_dicts,
    create_df,
    metric,
    quote,
    values,
)

MAX_UNSCALED_VALUE = 10**20 - 1
UNSCALED_VALUES = (
    st.integers(-9, 9)
    | st.integers(-MAX_UNSCALED_VALUE, MAX_UNSCALED_VALUE)
    | st.sampled_from([MAX_UNSCALED_VALUE, -MAX_UNSCALED_VALUE])
)
PRICES = UNSCALED_VALUES.map(lambda unscaled: Decimal(unscaled).scaleb(-10))
DAILY_PRICE_LISTS = st.lists(PRICES, min_size=1, max_size=7)


def compute_case_metrics(spark, cases):
    """Compute daily metrics for cases given as {name: (prices, previous day's stored average)}."""
    quotes = [
        quote(price, at(2), name)
        for name, (prices, _) in cases.items()
        for price in prices
    ]
    gold_rows = [
        metric(1, previous_avg, name) for name, (_, previous_avg) in cases.items()
    ]
    stats_df = daily_price_stats(create_df(spark, "silver_prices", quotes))
    return daily_metrics(stats_df, create_df(spark, "gold_metrics", gold_rows))


def test_metrics_handle_zero_divisors_rounding_ties_and_overflow(spark):
    cases = {
        "fits": (["0.01", "100"], None, "50.005", "999900", "0"),
        "jump": (["10001"], "1", "10001", "0", None),
        "just fits": (
            ["10000.9999994999"],
            "1",
            "10000.9999994999",
            "0",
            "999999.9999",
        ),
        "just over": (["10000.9999995"], "1", "10000.9999995", "0", None),
        "negative": (["-2", "1"], "-1", "-0.5", "-150", "-50"),
        "overflow": (["0.01", "100.01"], None, "50.01", None, "0"),
        "tie": (["2e-10", "3e-10"], None, "3e-10", "50", "0"),
        "tie below zero": (["-2e-10", "-3e-10"], None, "-3e-10", "-33.3333", "0"),
        "tiny": (["1e-10", "1e-10", "2e-10"], "1e-10", "1e-10", "100", "33.3333"),
        "zero low": (["0", "2"], None, "1", None, "0"),
        "zero previous": (["5"], "0", "5", "0", "0"),
    }
    actual_df = compute_case_metrics(
        spark, {name: row[:2] for name, row in cases.items()}
    )
    assert values(
        actual_df, "coin_id", "avg_price", "volatility_pct", "daily_change_pct"
    ) == [
        (name, *[text and Decimal(text) for text in row[2:]])
        for name, row in cases.items()
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.tuples(DAILY_PRICE_LISTS, st.none() | PRICES), min_size=40))
def test_metrics_match_exact_arithmetic_over_full_price_range(spark, cases):
    named_cases = {str(index): case for index, case in enumerate(cases)}
    expected = [
        {"coin_id": name, **brute_force.gold_metrics(*c)[0]}
        for name, c in named_cases.items()
    ]
    assert_same_rows(
        collect_dicts(compute_case_metrics(spark, named_cases).select(*expected[0])),
        expected,
    )


def test_ratios_differing_at_fortieth_decimal_place_sort_correctly(spark):
    pairs = [
        (MAX_UNSCALED_VALUE - a, MAX_UNSCALED_VALUE - b)
        for b in range(4)
        for a in range(b, 6)
    ] + [(1, MAX_UNSCALED_VALUE)]
    rows = [[Decimal(unscaled).scaleb(-10) for unscaled in pair] for pair in pairs]
    prices_df = spark.createDataFrame(rows, f"a {PRICE}, b {PRICE}")
    sorted_rows = prices_df.sort(ratio_sort_key(F.col("a"), F.col("b"))).collect()
    assert [Fraction(a) / Fraction(b) for a, b in sorted_rows] == sorted(
        Fraction(*p) for p in pairs
    )


def test_max_drawdown_breaks_ties_by_earliest_date(spark):
    prices = ["0.3", "0.3", "0.1", "0.3", "3.3", "1.1"]
    gold_df = create_df(
        spark, "gold_metrics", [metric(n, price) for n, price in enumerate(prices, 1)]
    )
    actual = values(
        series.max_drawdown(gold_df), "peak_date", "trough_date", "recovery_date"
    )
    assert actual == [(day(1), day(3), day(4))]
