"""Tests for physical plan properties that affect query scalability."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from pricelake.operators.daily_metrics import daily_price_stats
from pricelake.queries import all_queries
from tests.support import explain_plan, recorded_plans, setting, write_dataset

QUERIES = all_queries()
# The only queries whose rows pass through Python, always in Arrow batches.
ARROW_QUERIES = {"clipped_daily_average", "similar_coin_pairs", "detect_market_regimes"}
JVM_QUERIES = QUERIES.keys() - ARROW_QUERIES - {"fetch_live_prices"}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


def collect_query_plans(spark, data_dir, *names) -> list[str]:
    """Return the plans for the queries' write and collect actions and for their final results."""
    with recorded_plans() as action_plans, ThreadPoolExecutor(6) as pool:
        result_plans = list(
            pool.map(lambda name: explain_plan(QUERIES[name](spark, data_dir)), names)
        )
    return action_plans + result_plans


@pytest.mark.parametrize("data_dir", ["empty_dir"], indirect=True)
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(result):
    assert result == []


@pytest.mark.parametrize(
    ("names", "python_steps"),
    [(JVM_QUERIES, "Python|Arrow|Pandas"), (ARROW_QUERIES, "BatchEval")],
)
def test_plans_have_no_cross_joins_or_unexpected_python_udfs(
    spark, odd_dir, names, python_steps
):
    for plan in collect_query_plans(spark, odd_dir, *names):
        assert not re.search(f"CartesianProduct|NestedLoopJoin|{python_steps}", plan)


def test_usd_conversion_scans_silver_twice(spark, odd_dir):
    plans = collect_query_plans(spark, odd_dir, "usd_equivalent_prices")
    assert "".join(plans).count("silver_prices.parquet") == 2


def test_attempt_selection_does_not_aggregate_response_bodies(spark, odd_dir):
    [plan] = collect_query_plans(spark, odd_dir, "fetch_responses")
    assert "Aggregate" not in plan


def test_catalog_is_broadcast_after_size_check(spark, odd_dir):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert "hashpartitioning" not in explain_plan(
            QUERIES["union_sources"](spark, odd_dir)
        )


def test_similar_coin_buckets_exclude_return_vectors(spark, odd_dir):
    plan = explain_plan(QUERIES["similar_coin_pairs"](spark, odd_dir))
    [columns] = re.findall(r"\) FlatMapGroupsInArrow\nInput (.*)", plan)
    assert "signature" in columns
    assert "vector" not in columns


def test_flattening_scans_bronze_once_without_shuffle(spark, odd_dir):
    plan = explain_plan(QUERIES["union_sources"](spark, odd_dir))
    assert plan.count("bronze_payloads.parquet") == 1
    assert "hashpartitioning" not in plan


def test_daily_stats_use_column_pruning_partial_aggregation_and_one_shuffle(
    spark, odd_dir
):
    plan = explain_plan(
        daily_price_stats(spark.read.parquet(f"{odd_dir}/silver_prices.parquet"))
    )
    [columns] = re.findall("ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", columns) == [
        "coin_id",
        "vs_currency",
        "price",
        "source_timestamp",
    ]
    assert "partial_sum" in plan
    assert plan.count("hashpartitioning") == 1


@pytest.mark.parametrize(
    "name", ["top_movers", "latest_prices", "sample_quotes_for_review"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, odd_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", explain_plan(QUERIES[name](spark, odd_dir))
    )


@pytest.mark.parametrize(
    "name", ["preview_silver_changes", "reconcile_bronze_silver", "prices_as_of"]
)
def test_silver_lookups_push_down_time_range_filter(spark, odd_dir, name):
    plan = explain_plan(QUERIES[name](spark, odd_dir))
    assert re.search(r"PushedFilters: .*LessThan\w*\(source_timestamp", plan)
