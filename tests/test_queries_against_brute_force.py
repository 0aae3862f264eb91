"""Compare queries that are hard to express in SQL with pure Python reference implementations."""

from decimal import Decimal

import pytest

from pricelake.queries import all_queries
from pricelake.schemas import REQUEST_KEY
from tests import brute_force
from tests.brute_force import (
    INVALID,
    ReferenceWarehouse,
    canonical_json,
    decode,
    decode_payload,
)
from tests.support import assert_same_rows, collect_dicts, read_dataset

QUERIES = all_queries()
JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    Decimal: "number",
    bool: "boolean",
}


def normalize_json_column(rows, column):
    return [
        {**row, column: row[column] and canonical_json(decode(row[column]))}
        for row in rows
    ]


def entry_count(value):
    return len(value) if isinstance(value, dict) else None


@pytest.mark.parametrize(
    "name", ["ingest_bronze", "stream_ingest_bronze", "assemble_payload"]
)
def test_ingestion(name, data_dir, result):
    warehouse = ReferenceWarehouse(read_dataset(data_dir))
    if name != "ingest_bronze":
        warehouse.bronze.clear()
    for day in warehouse.logged_dates:
        warehouse.ingest(day)
    expected = list(warehouse.bronze.values())
    if name != "assemble_payload":
        for row in expected:
            row["entry_count"] = entry_count(decode(row["raw_json_payload"]))
    assert_same_rows(
        normalize_json_column(result, "raw_json_payload"),
        normalize_json_column(expected, "raw_json_payload"),
    )


@pytest.mark.parametrize("name", ["unwrap_envelope"])
def test_unwrap_envelope(data_dir, result):
    warehouse = ReferenceWarehouse(read_dataset(data_dir))
    expected = []
    for request_key in {key[:3] for key in warehouse.attempts}:
        response = warehouse.answer(*request_key)
        if (
            response
            and warehouse.sources.get(request_key[1], {}).get("provider") == "record"
        ):
            body = decode(response["body"])
            entry = (
                canonical_json(body.get("data", {})) if isinstance(body, dict) else None
            )
            expected.append(dict(zip(REQUEST_KEY, request_key), entry=entry))
    assert_same_rows(normalize_json_column(result, "entry"), expected)


@pytest.mark.parametrize("name", ["normalize_json"])
def test_normalize_json(data_dir, result):
    expected = {}
    for row in read_dataset(data_dir)["landed_payloads"]:
        value = decode_payload(row["raw_json_payload"])
        expected[row["delivery_id"]] = {
            "delivery_id": row["delivery_id"],
            "kind": (
                "invalid"
                if value is INVALID
                else JSON_TYPE_NAMES.get(type(value), "null")
            ),
            "encoded_twice": isinstance(decode(row["raw_json_payload"]), str),
            "entry_count": entry_count(value),
            "normalized": None if value is INVALID else canonical_json(value),
        }
    assert_same_rows(
        normalize_json_column(result, "normalized"), list(expected.values())
    )


@pytest.mark.parametrize("name", ["build_gold"])
def test_build_gold_matches_sequential_daily_runs(data_dir, result):
    warehouse = ReferenceWarehouse(read_dataset(data_dir))
    for day in sorted({key[-1].date() for key in warehouse.silver}):
        warehouse.build(day, strict=True)
    assert_same_rows(result, list(warehouse.gold.values()))


@pytest.mark.parametrize("name", ["run_daily_layers"])
def test_run_daily_layers_matches_sequential_pipeline_runs(data_dir, result):
    warehouse = ReferenceWarehouse(read_dataset(data_dir))
    for day in warehouse.logged_dates:
        warehouse.ingest(day)
        if warehouse.load(day, strict=True) is not None:
            warehouse.build(day, strict=True)
    assert_same_rows(result, list(warehouse.gold.values()))


@pytest.mark.parametrize("name", ["backfill_layers"])
def test_backfill_layers(data_dir, result):
    warehouse = ReferenceWarehouse(read_dataset(data_dir))
    affected_dates = set()
    for day in warehouse.logged_dates:
        warehouse.ingest(day)
        affected_dates |= warehouse.load(day, strict=False)
    for day in sorted(affected_dates):
        warehouse.build(day, strict=False)
    assert_same_rows(result, list(warehouse.gold.values()))


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("unchanged_payloads", "bronze_payloads"),
        ("clipped_daily_average", "silver_prices"),
        ("source_trust_weights", "silver_prices"),
        ("cross_rates_to_usd", "silver_prices"),
        ("link_coin_aliases", "source_catalog"),
    ],
)
def test_report(name, table, data_dir, result):
    expected = list(getattr(brute_force, name)(read_dataset(data_dir)[table]))
    assert expected
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "name", ["clipped_daily_average", "source_trust_weights", "cross_rates_to_usd"]
)
def test_splitting_skewed_groups_preserves_results(
    spark, odd_dir, max_group_rows, name
):
    max_group_rows(12)
    expected = list(getattr(brute_force, name)(read_dataset(odd_dir)["silver_prices"]))
    assert_same_rows(collect_dicts(QUERIES[name](spark, odd_dir)), expected)
