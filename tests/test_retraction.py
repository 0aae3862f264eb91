"""Tests for quote retraction: verdict precedence, gold recomputation and job reruns."""

from itertools import count
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from pricelake.plans.layers import pending_payloads
from pricelake.plans.retraction import latest_bad_verdicts, retract_bad_quotes
from pricelake.schemas import RETRACTED_QUOTES
from tests.support import (
    Stopped,
    at,
    data_files,
    day,
    create_df,
    metric,
    payload,
    quote,
    values,
    verdict,
)

QUOTES = [
    quote(10, at(2)),
    quote(1000, at(2), name="south"),
    quote(15, at(3)),
    quote(7, at(5)),
    quote(8, at(6)),
    quote(3, at(8), coin="elm"),
    quote(4, at(11)),
]
STORED_GOLD = [
    *(metric(number, 5) for number in (1, 2, 5, 11)),
    metric(6, 8, daily_change_pct=60),
    *(metric(number, 3, "elm") for number in (8, 9)),
    metric(8, 6, "ash"),
]
VERDICTS = [
    verdict(1, True, at(2), name="south"),
    verdict(2, True, at(5)),
    verdict(3, True, at(8), coin="elm"),
    verdict(4, True, at(8), coin="ash"),
    verdict(5, False, at(11)),
]


@pytest.fixture
def retract(spark, lake):
    lake.silver.upsert(create_df(spark, "silver_prices", QUOTES))
    lake.gold.upsert(create_df(spark, "gold_metrics", STORED_GOLD))
    return lambda: retract_bad_quotes(lake, create_df(spark, "quote_reviews", VERDICTS))


def assert_retracted(spark, lake):
    """Check the retracted quotes, silver and gold tables by reading their Parquet directly."""
    tables = lake.table(RETRACTED_QUOTES), lake.silver, lake.gold
    retracted_df, silver_df, gold_df = (
        spark.read.parquet(table.location) for table in tables
    )
    assert values(retracted_df, "review_id", "price") == [(1, 1000), (2, 7), (3, 3)]
    assert values(silver_df, "price") == [(4,), (8,), (10,), (15,)]
    assert values(
        gold_df, "metric_date", "coin_id", "avg_price", "daily_change_pct"
    ) == [
        (day(1), "oak", 5, 0),
        (day(2), "oak", 10, 100),
        (day(3), "oak", 15, 50),
        (day(6), "oak", 8, 0),
        (day(8), "ash", 6, 0),
        (day(9), "elm", 3, 0),
        (day(11), "oak", 5, 0),
    ]


def test_latest_non_null_verdict_takes_precedence(spark):
    histories = {
        "ash": [True, False],
        "elm": [False, True],
        "fir": [None],
        "oak": [True, None],
    }
    rows = [
        verdict(review_id, is_bad, at(1), coin=coin)
        for coin, history in histories.items()
        for review_id, is_bad in enumerate(history)
    ]
    bad_verdicts_df = latest_bad_verdicts(create_df(spark, "quote_reviews", rows * 2))
    assert values(bad_verdicts_df, "coin_id", "review_id") == [("elm", 1), ("oak", 0)]


def test_writes_only_changed_partitions_and_rerun_is_noop(spark, lake, retract):
    files_before = [data_files(table.location) for table in (lake.silver, lake.gold)]
    retract()
    assert_retracted(spark, lake)
    silver_days, gold_days = (
        {int(path.parts[0][-2:]) for path in data_files(table.location) - files}
        for table, files in zip((lake.silver, lake.gold), files_before)
    )
    assert (silver_days, gold_days) == ({2, 5, 8}, {2, 3, 5, 6, 8})

    files_after_first_run = data_files(lake.root)
    retract()
    assert data_files(lake.root) == files_after_first_run


def test_fully_retracted_payload_is_not_pending(spark, lake, retract):
    payloads = [payload("north", {"oak": {"usd": 7}}, number) for number in (5, 7)]
    lake.bronze.upsert(create_df(spark, "bronze_payloads", payloads))
    retract()
    assert values(pending_payloads(lake), "logical_date") == [(day(7),)]


@pytest.mark.parametrize("writes", range(1, 6))
def test_rerun_recovers_from_failure_between_writes(spark, lake, retract, writes):
    original_write = DataFrameWriter.parquet
    write_counter = count()

    def write_or_fail(writer, path):
        if path.startswith(lake.root) and next(write_counter) == writes:
            raise Stopped(path)
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", write_or_fail), pytest.raises(
        Stopped
    ):
        retract()
    retract()
    assert_retracted(spark, lake)
