"""Tests that hot groups are split across tasks and give the same results as unsplit groups."""

import statistics

import pytest
from pyspark.sql import functions as F

from pricelake.operators.groups import (
    MEDIAN,
    SlicedGroups,
    SmallGroups,
    percentile,
    split_by_size,
)
from tests.support import values

# Most rows share one key, and most of those share one value. `mark` has long runs of nulls.
SKEWED_ROWS = [
    ("hot", n, 7 if n % 3 else n * 37 % 101, n if n % 400 == 5 else None)
    for n in range(900)
]
SKEWED_ROWS += [("few", 0, 4, None), ("few", 1, 9, 1), ("one", 0, -2, 0)]


@pytest.fixture
def rows(spark, max_group_rows):
    max_group_rows(100)
    return spark.createDataFrame(
        SKEWED_ROWS, "key string, step int, value int, mark int"
    )


@pytest.fixture(params=[SmallGroups, SlicedGroups])
def groups(request):
    return request.param(["key"])


def test_only_groups_above_the_limit_are_sliced(rows):
    splits = split_by_size(rows, ["key"])
    assert [
        (type(groups), values(split_df.select("key").distinct()))
        for split_df, groups in splits
    ] == [
        (SmallGroups, [("few",), ("one",)]),
        (SlicedGroups, [("hot",)]),
    ]


def test_hot_group_is_split_across_partitions(rows):
    totals_df = SlicedGroups(["key"]).with_preceding(
        rows, ["step"], sums={"total": "value"}
    )
    partition_stats_df = totals_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max("total")
    )
    assert max(count for _, count, _ in partition_stats_df.collect()) < 900 / 2


def test_order_statistics(rows, groups):
    hot_values = sorted(row[2] for row in SKEWED_ROWS if row[0] == "hot")
    actual_df = groups.statistics(
        rows, "value", low=percentile(1), middle=MEDIAN, high=percentile(95)
    )
    assert values(actual_df) == [
        ("few", 4, 6.5, 9),
        ("hot", hot_values[8], statistics.median(hot_values), hot_values[854]),
        ("one", -2, -2, -2),
    ]


@pytest.mark.parametrize("value_type", ["decimal(20,10)", "double", "bigint"])
def test_order_statistics_are_exact_for_large_sliced_groups(spark, value_type):
    distributions = {
        "spread": "hash(id) * 0.001",
        "ascending": "id",
        "negative": "-1 - id * 0.37",
        "two clumps": "id % 2 * 1000 + id * 0.0000000001",
        "mostly zero": "if(id % 20 = 0, hash(id), 0)",
        "finer than a double": "1234567890.1234567 + id % 9 * 0.0000000001",
        "ends of the type": "if(id % 3 = 0, -1y, 1y) * (9999999999.9999999999 - id % 7 * 1e-10bd)",
    }
    map_entries = ", ".join(
        f"'{key}', cast({expr} as {value_type})" for key, expr in distributions.items()
    )
    df = spark.range(0, 40_000, 1, 50).selectExpr(f"explode(map({map_entries}))")
    stat_specs = {
        f"p{percent}": percentile(percent) for percent in (1, 25, 95, 100)
    } | {"m": MEDIAN}
    actual = values(SlicedGroups(["key"]).statistics(df, "value", **stat_specs))
    assert actual == values(SmallGroups(["key"]).statistics(df, "value", **stat_specs))


def test_running_totals_last_values_and_run_numbers_carry_across_slices(rows, groups):
    expected = []
    for key in ("few", "hot", "one"):
        total = 0
        last_mark = None
        last_value = None
        run_number = 0
        for _, step, value, mark in (row for row in SKEWED_ROWS if row[0] == key):
            run_number += value != last_value
            expected.append((key, step, total, last_mark, run_number))
            total, last_value = total + value, value
            last_mark = last_mark if mark is None else mark

    actual_df = groups.with_preceding(
        rows, ["step"], sums={"total": "value"}, latest={"last": "mark"}
    )
    actual_df = groups.with_run_number(actual_df, ["step"], "value")
    assert values(actual_df, "key", "step", "total", "last", "run") == expected
