"""Tests the output, reported outcomes and rerun behavior of the layer jobs on small datasets."""

from datetime import timedelta
from decimal import Decimal

import pytest

from pricelake.days import date_range
from pricelake.operators.responses import RetryPolicy
from pricelake.plans import bronze, gold, layers, silver
from pricelake.schemas import (
    INGEST_LOG,
    QUARANTINE,
    REJECTED_DELIVERIES,
    REJECTED_UPDATES,
)
from pricelake.sources.tables import ConstraintError
from tests.support import (
    NOW,
    Stopped,
    at,
    attempt,
    data_files,
    day,
    delivery,
    create_df,
    metric,
    payload,
    quote,
    source,
    stop_before_writing,
    update,
    values,
)


@pytest.fixture
def catalog(spark):
    sources = [
        source("north", currencies=["usd", "eur"]),
        source("east", "record", ["oak", "elm"]),
    ]
    return create_df(spark, "source_catalog", sources)


def format_outcomes(outcomes):
    return [
        f"{outcome.day.day} {outcome.layer} {outcome.status}" for outcome in outcomes
    ]


def gold_daily_changes(lake):
    rows = values(
        lake.gold.read(), "metric_date", "coin_id", "avg_price", "daily_change_pct"
    )
    return [(date.day, *rest) for date, *rest in rows]


def oak_payload(price):
    return {"oak": {"usd": price}}


def test_daily_pipeline_builds_metrics_from_two_sources_idempotently(
    spark, lake, catalog
):
    attempts = [
        attempt(
            "north",
            {"oak": {"usd": 40000, "eur": 38000}, "elm": {"usd": 2000, "eur": 1900}},
        ),
        attempt("east", {"data": {"priceUsd": "40230.12"}}),
        attempt("east", {"data": {"priceUsd": "2010.5"}}, ordinal=1),
        attempt(
            "north", {"oak": {"usd": 42000, "eur": 39900}, "elm": {"usd": 1950}}, 2
        ),
        attempt("east", {"data": {"priceUsd": "41900"}}, 2),
        attempt("east", {}, 2, ordinal=1),
        attempt("north", oak_payload(43000), 4),
    ]
    attempts_df = create_df(spark, "api_responses", attempts)
    days = date_range(day(1), day(4))
    expected = [
        (1, "elm", "EUR", "1900", "1900", "1900", "0", "0"),
        (1, "elm", "USD", "2005.25", "2000", "2010.5", "0.525", "0"),
        (1, "oak", "EUR", "38000", "38000", "38000", "0", "0"),
        (1, "oak", "USD", "40115.06", "40000", "40230.12", "0.5753", "0"),
        (2, "elm", "USD", "1950", "1950", "1950", "0", "-2.7553"),
        (2, "oak", "EUR", "39900", "39900", "39900", "0", "5"),
        (2, "oak", "USD", "41950", "41900", "42000", "0.2387", "4.5742"),
        (4, "oak", "USD", "43000", "43000", "43000", "0", "0"),
    ]
    for _ in range(2):
        outcomes = layers.run_daily_layers(lake, catalog, attempts_df, days, NOW)
        assert [o.status for o in outcomes] == ["done"] * 6 + ["empty"] * 3 + [
            "done"
        ] * 3
        assert (lake.bronze.read().count(), lake.silver.read().count()) == (5, 11)
        assert values(lake.gold.read()) == [
            (day(day_number), coin, currency, *map(Decimal, metrics))
            for day_number, coin, currency, *metrics in expected
        ]


def test_failed_source_keeps_existing_payload_and_does_not_block_others(
    spark, lake, catalog
):
    existing_payloads = [payload("east", "{}"), payload("north", "{}")]
    lake.bronze.upsert(create_df(spark, "bronze_payloads", existing_payloads))
    attempts = [
        attempt("north", "busy", status=503),
        attempt("north", "[2]", number=2),
        attempt("east", {"data": 1}),
        attempt("east", "{", ordinal=1),
        attempt("east", {"data": None}, ordinal=1, number=3),
    ]
    attempts_df = create_df(spark, "api_responses", attempts)
    [outcome] = bronze.ingest_bronze(lake, catalog, attempts_df, day(1))
    assert (outcome.status, outcome.accepted, outcome.rejected) == ("done", 1, 1)
    assert values(lake.bronze.read(), "raw_json_payload") == [("[2]",), ("{}",)]
    assert values(lake.table(INGEST_LOG).read().drop("logical_date")) == [
        ("east", "request_failed", 1),
        ("north", None, None),
    ]

    bronze.ingest_bronze(lake, catalog, attempts_df, day(1), RetryPolicy(attempts=3))
    assert values(lake.bronze.read(), "raw_json_payload") == [
        ("[2]",),
        ('{"elm":null,"oak":1}',),
    ]
    assert lake.table(INGEST_LOG).read().filter("reason is not null").isEmpty()


def test_invalid_json_deliveries_are_rejected_without_overwriting_bronze(spark, lake):
    rows = [
        delivery(1, "north", "1"),
        delivery(2, "north", "{"),
        delivery(3, "north", None, 2),
    ]
    for _ in range(2):
        outcomes = bronze.upsert_bronze(lake, create_df(spark, "landed_payloads", rows))
        assert [(o.accepted, o.rejected) for o in outcomes] == [(1, 1), (0, 1)]
    assert values(lake.bronze.read(), "delivery_id") == [(1,)]
    assert values(lake.table(REJECTED_DELIVERIES).read(), "delivery_id") == [(2,), (3,)]


@pytest.fixture
def dirty_lake(spark, lake):
    rows = [
        payload("north", oak_payload(1), 1),
        payload("north", {"oak": {"usd": 2, "eur": "n/a"}, "elm": 7}, 2),
        payload("east", "[]", 2),
        payload("north", "{}", 3),
        payload("north", oak_payload(4), 4),
    ]
    lake.bronze.upsert(create_df(spark, "bronze_payloads", rows))
    return lake


def test_invalid_value_fails_only_its_own_date(dirty_lake, catalog):
    outcomes = silver.build_silver(dirty_lake, catalog, date_range(day(1), day(5)), NOW)
    assert [outcome.status for outcome in outcomes] == [
        "done",
        "failed",
        "empty",
        "done",
        "empty",
    ]
    assert values(dirty_lake.silver.read(), "price", "processed_timestamp") == [
        (1, NOW),
        (4, NOW),
    ]


def test_lenient_load_quarantines_each_invalid_record_once(dirty_lake, catalog):
    for _ in range(2):
        [outcome] = silver.build_silver_lenient(dirty_lake, catalog, day(2), NOW)
        assert (outcome.accepted, outcome.rejected) == (1, 3)
    assert values(dirty_lake.silver.read(), "price") == [(2,)]
    assert values(
        dirty_lake.table(QUARANTINE).read(), "coin_id", "vs_currency", "reason"
    ) == [
        (None, None, "bad_payload"),
        ("elm", None, "bad_entry"),
        ("oak", "EUR", "not_numeric"),
    ]


def test_reextracting_date_adds_snapshot_to_gold_average(spark, lake, catalog):
    for price, hours in [(10, 8), (20, 16)]:
        attempts = [attempt("north", oak_payload(price), received_at=at(1, hours))]
        layers.run_daily_layers(
            lake, catalog, create_df(spark, "api_responses", attempts), day(1), NOW
        )
    assert values(lake.bronze.read(), "extracted_at") == [(at(1, 16),)]
    assert gold_daily_changes(lake) == [(1, "oak", 15, 0)]


def test_gold_excludes_late_arriving_quotes_until_backfill(spark, lake, catalog):
    attempts = [
        attempt("north", oak_payload(10), 1),
        attempt("north", oak_payload(30), 2, received_at=at(1, 23)),
        attempt("north", oak_payload(50), 3, received_at=at(4, 0)),
    ]
    attempts_df = create_df(spark, "api_responses", attempts)
    days = date_range(day(1), day(3))
    layers.run_daily_layers(lake, catalog, attempts_df, days, NOW)
    assert gold_daily_changes(lake) == [(1, "oak", 10, 0)]
    layers.backfill_layers(lake, catalog, attempts_df, days, NOW)
    assert gold_daily_changes(lake) == [(1, "oak", 20, 0), (4, "oak", 50, 0)]


@pytest.mark.parametrize("layer", ["silver", "gold"])
def test_interrupted_layer_is_retried_without_rerunning_upstream(
    spark, lake, catalog, layer
):
    attempts_df = create_df(
        spark,
        "api_responses",
        [attempt("north", oak_payload(1)), attempt("north", oak_payload("?"), 2)],
    )
    days = [day(1), day(2)]
    with stop_before_writing(layer), pytest.raises(Stopped):
        layers.run_daily_layers(lake, catalog, attempts_df, days, NOW)
    files_before = data_files(lake.root)

    outcomes = layers.run_daily_layers(lake, catalog, None, days, NOW, start_at=layer)
    assert [s for s in format_outcomes(outcomes) if "gold" in s] == [
        "1 gold done",
        "2 gold skipped",
    ]
    assert gold_daily_changes(lake) == [(1, "oak", 1, 0)]
    assert files_before < data_files(lake.root)


def test_daily_change_after_failed_day_uses_existing_gold_rows(spark, lake):
    prices = {1: "0.001", 2: 100, 3: 110, 4: 121}
    lake.silver.upsert(
        create_df(spark, "silver_prices", [quote(p, at(n)) for n, p in prices.items()])
    )
    lake.gold.upsert(
        create_df(spark, "gold_metrics", [metric(2, 55), metric(3, 9, "elm")])
    )
    for _ in range(2):
        outcomes = gold.build_gold(lake, date_range(day(1), day(5)))
        assert [o.status for o in outcomes] == [
            "done",
            "failed",
            "done",
            "done",
            "empty",
        ]
        assert gold_daily_changes(lake)[1:] == [
            (2, "oak", 55, 0),
            (3, "elm", 9, 0),
            (3, "oak", 110, 100),
            (4, "oak", 121, 10),
        ]


def test_gold_failure_can_cascade_to_next_day(spark, lake):
    quotes = [quote("0.0001", at(1, 1)), quote(200, at(1, 2)), quote(100, at(2))]
    lake.silver.upsert(create_df(spark, "silver_prices", quotes))
    lake.gold.upsert(create_df(spark, "gold_metrics", [metric(1, "0.0001")]))
    assert format_outcomes(gold.build_gold(lake, [day(1), day(2)])) == [
        "1 gold failed",
        "2 gold failed",
    ]
    assert gold_daily_changes(lake) == [(1, "oak", Decimal("0.0001"), 0)]


def test_rebuilding_day_leaves_next_daily_change_stale_until_repaired(spark, lake):
    lake.silver.upsert(
        create_df(spark, "silver_prices", [quote(5, at(1)), quote(99, at(2))])
    )
    lake.gold.upsert(create_df(spark, "gold_metrics", [metric(1, 10), metric(2, 10)]))
    assert gold.build_gold_day(lake, day(1)).status == "done"
    assert gold_daily_changes(lake) == [(1, "oak", 5, 0), (2, "oak", 10, 0)]

    assert values(gold.repair_daily_change(lake)) == [(day(2), "oak", "USD", 0, 100)]
    assert gold_daily_changes(lake) == [(1, "oak", 5, 0), (2, "oak", 10, 100)]
    assert gold.repair_daily_change(lake).isEmpty()


def test_build_gold_day_requires_date_and_silver_table(lake):
    with pytest.raises(ValueError, match="expected a date"):
        gold.build_gold_day(lake, None)
    with pytest.raises(FileNotFoundError, match="no silver table"):
        gold.build_gold_day(lake, day(1))


@pytest.fixture
def stale_lake(spark, lake):
    """Seed three days of oak and elm with silver prices of 10 and stale gold averages of 1."""
    keys = [(day_number, coin) for day_number in (1, 2, 3) for coin in ("elm", "oak")]
    lake.silver.upsert(
        create_df(spark, "silver_prices", [quote(10, at(n), coin) for n, coin in keys])
    )
    lake.gold.upsert(
        create_df(spark, "gold_metrics", [metric(n, 1, coin) for n, coin in keys])
    )
    return lake


EXPECTED_REFRESHED_METRICS = [
    (1, "elm", 1, 0),
    (1, "oak", 20, 0),
    (2, "elm", 1, 0),
    (2, "oak", 10, -50),
    (3, "elm", 1, 0),
    (3, "oak", 1, 0),
]


@pytest.mark.parametrize("table", ["quarantine", "gold", "silver"])
def test_resume_recovers_from_interruption_before_any_write(
    spark, stale_lake, catalog, table
):
    processed = payload("north", oak_payload(77))
    pending = payload("east", {"oak": {"priceUsd": 30}, "elm": 0})
    stale_lake.bronze.upsert(create_df(spark, "bronze_payloads", [processed, pending]))
    with stop_before_writing(table), pytest.raises(Stopped):
        layers.resume_after_stop(stale_lake, catalog, NOW)
    layers.resume_after_stop(stale_lake, catalog, NOW)
    assert gold_daily_changes(stale_lake) == EXPECTED_REFRESHED_METRICS
    assert values(stale_lake.table(QUARANTINE).read(), "reason") == [("bad_entry",)]

    files_before = data_files(stale_lake.root)
    assert layers.resume_after_stop(stale_lake, catalog, NOW + timedelta(1)) == []
    assert data_files(stale_lake.root) == files_before


def test_corrections_recover_from_interruption_between_silver_and_gold(
    spark, stale_lake
):
    updates_df = create_df(
        spark, "price_updates", [update(1, 20.0, at(1)), update(2, 1e10, at(1))]
    )
    with stop_before_writing("gold"), pytest.raises(Stopped):
        layers.apply_price_corrections(stale_lake, updates_df)
    layers.apply_price_corrections(stale_lake, updates_df)
    assert gold_daily_changes(stale_lake) == EXPECTED_REFRESHED_METRICS
    rejected_df = stale_lake.table(REJECTED_UPDATES).read()
    assert values(rejected_df) == [
        (2, "oak", "USD", 1e10, "north", at(1), NOW, "price_out_of_range")
    ]


def test_strict_upsert_with_invalid_update_writes_nothing(spark, lake):
    valid_update = update(1, 1.0, at(1))
    invalid_update = update(2, 1.0, None)
    with pytest.raises(ConstraintError, match="null_source_timestamp"):
        silver.upsert_silver(
            lake,
            create_df(spark, "price_updates", [valid_update, invalid_update]),
            strict=True,
        )
    assert data_files(lake.root) == set()
    silver.upsert_silver(
        lake, create_df(spark, "price_updates", [valid_update]), strict=True
    )
    assert lake.silver.read().count() == 1
