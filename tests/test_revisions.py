"""Tests for the revision history of daily price metrics."""

from decimal import Decimal

from pricelake.analytics.revisions import daily_price_revisions
from tests.support import at, day, create_df, quote, values


def compute_revisions(spark, *arrivals):
    quotes = [
        quote(price, at(2, hour), processed_timestamp=processed_at)
        for hour, (price, processed_at) in enumerate(arrivals)
    ]
    return daily_price_revisions(create_df(spark, "silver_prices", quotes))


def test_each_day_with_new_quotes_creates_revision_even_if_price_stats_are_unchanged(
    spark,
):
    revisions_df = compute_revisions(
        spark, (1, None), (2, at(1)), (3, at(2)), (2, at(4, 0)), (-3, at(9))
    )
    assert values(revisions_df.drop("metric_date", "coin_id", "vs_currency")) == [
        (day(2), 1, 3, 2, 1, 3, None, day(4)),
        (day(4), 2, 4, 2, 1, 3, 2, day(9)),
        (day(9), 3, 5, 1, -3, 3, 2, None),
    ]


def test_averages_are_rounded_once_and_away_from_zero(spark):
    revisions_df = compute_revisions(spark, ("-1e-10", at(2)), (0, at(2)), (0, at(3)))
    assert values(revisions_df, "revision", "avg_price") == [
        (1, Decimal("-1e-10")),
        (2, 0),
    ]
