"""Check that queries with a SQL equivalent return the same results as DuckDB."""

import pytest

from pricelake.queries import all_queries, sql
from tests.support import assert_same_rows, collect_dicts, run_duckdb_query

QUERIES = all_queries()


@pytest.mark.parametrize(
    ("name", "hot_from"),
    [
        ("api_health", 12),
        ("consensus_price", 12),
        ("frozen_quotes", 12),
        ("implied_fx_rates", 12),
        ("outlier_quotes", 12),
        ("prices_as_of", 40),
        ("rate_limit_audit", 24),
        ("source_deviation", 12),
        ("stream_price_jumps", 12),
        ("stream_source_outages", 5),
        ("time_weighted_price", 12),
        ("usd_equivalent_prices", 12),
    ],
)
def test_splitting_skewed_groups_preserves_results(
    spark, odd_dir, max_group_rows, name, hot_from
):
    max_group_rows(hot_from)
    assert_same_rows(
        collect_dicts(QUERIES[name](spark, odd_dir)), run_duckdb_query(name, odd_dir)
    )
