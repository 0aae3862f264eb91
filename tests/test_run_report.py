"""Tests for the run date report."""

import re

import pytest

from pricelake.plans.run_report import report_run_date
from pricelake.queries import layers
from tests.support import (
    at,
    day,
    create_df,
    metric,
    payload,
    explain_plan,
    quote,
    values,
)


@pytest.fixture
def filled(spark, lake):
    payloads = [
        payload("north", "{}", 2, extracted_at=at(3)),
        payload("west", " []", 2, extracted_at=None),
        payload("east", "{}", 1),
    ]
    quotes = [
        *(quote(price, at(2, hour)) for price, hour in [(1, 0), (0, 23.5), (5, 24)]),
        quote(-1, at(2), coin="elm"),
        quote(2, at(2), coin="Oak", name="south"),
    ]
    lake.bronze.upsert(create_df(spark, "bronze_payloads", payloads))
    lake.silver.upsert(create_df(spark, "silver_prices", quotes))
    lake.gold.upsert(
        create_df(spark, "gold_metrics", [metric(2, None), metric(3, 1, "elm")])
    )
    return lake


def test_reports_sources_with_payload_or_quotes_using_only_run_date_partitions(filled):
    report_df = report_run_date(filled, day(2))
    assert values(report_df) == [
        (day(2), "north", "{}", at(3), 3, 2, 1, at(2, 0), at(2, 23.5)),
        (day(2), "south", None, None, 1, 1, 1, at(2), at(2)),
        (day(2), "west", " []", None, 0, 0, 0, None, None),
    ]
    assert {
        re.search(r"_date=([\d-]+)", file)[1] for file in report_df.inputFiles()
    } == {"2024-03-02"}


def test_report_is_empty_for_date_without_data(filled):
    assert values(report_run_date(filled, day(9))) == []


def test_date_filter_is_pushed_down_to_unpartitioned_layers(spark, odd_dir):
    plan = explain_plan(layers.report_run_date(spark, odd_dir))
    pushed_filters = "".join(re.findall("PushedFilters: .*", plan))
    for condition in (
        "EqualTo(logical_date",
        "LessThan(source_timestamp",
        "EqualTo(metric_date",
    ):
        assert condition in pushed_filters
