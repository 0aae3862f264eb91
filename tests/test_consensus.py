"""Tests that source deviation from the consensus is computed once, with or without hot keys."""

import pytest

from pricelake.analytics.consensus import source_deviation
from tests.support import at, create_df, explain_plan, quote, recorded_plans, values

QUOTES = [
    quote(price, at(day_number), name=name)
    for day_number in range(1, 9)
    for name, price in [
        ("north", day_number),
        ("east", 8),
        ("south" if day_number < 3 else "west", 16),
    ]
]
EXPECTED_DEVIATIONS = [
    ("east", 8, 1, 1, 1),
    ("north", 8, 4.5 / 8, 2 / 8, 6 / 8),
    ("south", 2, 2, 2, 2),
    ("west", 6, 2, 2, 2),
]


def test_closing_prices_are_shuffled_once_with_hot_sources(spark, max_group_rows):
    max_group_rows(5)
    with recorded_plans() as plans:
        deviations_df = source_deviation(create_df(spark, "silver_prices", QUOTES))
    assert (
        sum("max_by(price" in plan for plan in [*plans, explain_plan(deviations_df)])
        == 1
    )
    assert values(deviations_df) == EXPECTED_DEVIATIONS


@pytest.mark.parametrize("limit", [7, 100])
def test_deviation_groups_null_keys_and_ignores_duplicates_and_invalid_prices(
    spark, max_group_rows, limit
):
    max_group_rows(limit)
    source_prices = [(None, 1), ("upper", 2), ("lower", 4)]
    null_key_quotes = [
        quote(price, at(1), coin=None, name=name) for name, price in source_prices
    ]
    invalid_quotes = [
        quote(0, at(1, 20)),
        quote(-3, at(2, 20)),
        {**quote(1, at(3, 20)), "price": None},
    ]
    deviations_df = source_deviation(
        create_df(spark, "silver_prices", QUOTES * 2 + null_key_quotes + invalid_quotes)
    )
    null_key_deviations = [(name, 1, *[price / 2] * 3) for name, price in source_prices]
    assert values(deviations_df) == sorted(
        EXPECTED_DEVIATIONS + null_key_deviations, key=lambda row: row[0] or ""
    )


@pytest.mark.parametrize("quotes", [[], QUOTES[:2]])
def test_deviation_is_empty_with_fewer_than_three_sources(spark, quotes):
    assert values(source_deviation(create_df(spark, "silver_prices", quotes))) == []
