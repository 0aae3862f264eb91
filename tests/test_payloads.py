"""Tests for parsing prices from payloads. The malformed payloads are synthetic."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricelake.functions.json_values import to_json_string
from pricelake.operators.payloads import read_prices
from tests.support import at, create_df, payload, source, values

SKIPPED = None

# (JSON price, expected result for a matrix source, expected result for a record source)
PRICE_RULES = [
    ("null", SKIPPED, SKIPPED),
    *[(text, 0, SKIPPED) for text in ("0", "0.0", "-0e0", "1e-400", "false")],
    *[(text, "not_numeric", SKIPPED) for text in ('""', "[]", "{ }")],
    *[(text, "1.5", "1.5") for text in ("1.5", '"1.5"', '" +15e-1\\n"', '"\\u0031.5"')],
    ('"0"', 0, 0),
    ('".5"', "0.5", "0.5"),
    ("true", 1, 1),
    ("-2", -2, -2),
    ("5e-11", "1e-10", "1e-10"),
    ("-5e-11", "-1e-10", "-1e-10"),
    ("4e-11", 0, 0),
    ('"1234567890.1234567891"', "1234567890.1234567", "1234567890.1234567"),
    *[
        (text, "not_numeric", "not_numeric")
        for text in (
            '"abc"',
            '"NaN"',
            '"Infinity"',
            '"1.5d"',
            '"0x1p3"',
            '" "',
            '"true"',
            "[1]",
        )
    ],
    *[
        (text, "out_of_range", "out_of_range")
        for text in (
            "1e10",
            "-10000000000",
            "9999999999.9999999999",
            "1e400",
            '"1e400"',
        )
    ],
]


def read(spark, content, provider="matrix", currencies=("usd",), **overrides):
    catalog_df = create_df(
        spark, "source_catalog", [source("north", provider, currencies=currencies)]
    )
    bronze_df = create_df(
        spark, "bronze_payloads", [payload("north", content, **overrides)]
    )
    rows = values(
        read_prices(bronze_df, catalog_df), "coin_id", "vs_currency", "reason", "price"
    )
    return [(coin, currency, reason or price) for coin, currency, reason, price in rows]


@pytest.mark.parametrize(
    ("provider", "member", "column"), [("matrix", "usd", 1), ("record", "priceUsd", 2)]
)
def test_price_rules(spark, provider, member, column):
    entries = [
        f'{json.dumps(rule[0])}: {{"{member}": {rule[0]}}}' for rule in PRICE_RULES
    ]
    expected = {
        rule[0]: outcome if "_" in str(outcome) else Decimal(outcome)
        for rule in PRICE_RULES
        if (outcome := rule[column]) is not SKIPPED
    }
    actual = read(spark, "{" + ",".join(entries) + "}", provider)
    assert {coin: outcome for coin, _, outcome in actual} == expected


@pytest.mark.parametrize(
    ("content", "settings", "expected"),
    [
        ("{}", {}, []),
        ("[1]", {}, [(None, None, "bad_payload")]),
        ("[1]", {"provider": "ticker"}, []),
        ('{"oak":{"usd":1}}!', {}, [(None, None, "bad_payload")]),
        ('{"oak":null}', {"currencies": ["usd", "eur"]}, [("oak", None, "bad_entry")]),
        ('{"oak":null}', {"currencies": [None]}, []),
        ('{"oak":5,"oak":{"usd":1,"usd":2}}', {}, [("oak", "USD", 2)]),
        (json.dumps('{"oak":{"usd":1}}'), {}, [("oak", "USD", 1)]),
        (
            json.dumps(json.dumps('{"oak":{"usd":1}}')),
            {},
            [(None, None, "bad_payload")],
        ),
        ('{"oak":{"USD":1,"gbp":2}}', {}, []),
        ('{"oak":{"usd":1,"eur":2}}', {"currencies": None}, [("oak", "USD", 1)]),
        ('{"oak":{"usd":1}}', {"currencies": ["usd", "USD"]}, [("oak", "USD", 1)] * 2),
        ('{"oak":{"a.b[0]":1}}', {"currencies": ["A.b[0]"]}, [("oak", "A.B[0]", 1)]),
        ('{"oak":{"usd":1}}', {"extracted_at": None}, [("oak", "USD", "no_timestamp")]),
        (
            '{"oak":{"goldgrammes":1}}',
            {"currencies": ["goldgrammes"], "extracted_at": None},
            [("oak", "GOLDGRAMMES", "long_currency")],
        ),
        (
            '{"elm":{"id":"oak","priceUsd":"1"}}',
            {"provider": "record", "currencies": []},
            [("elm", "USD", 1)],
        ),
    ],
)
def test_payload_rules(spark, content, settings, expected):
    assert read(spark, content, **settings) == expected


def test_reads_all_entries_from_payload_with_many_coins(spark):
    coins = {f"coin-{number:06}": {"usd": number} for number in range(100_000)}
    assert read(spark, coins) == [
        (coin, "USD", entry["usd"]) for coin, entry in coins.items()
    ]


@pytest.mark.parametrize(("megabytes", "encoded_twice"), [(21, True), (136, False)])
def test_reads_all_quotes_from_large_payload(spark, megabytes, encoded_twice):
    entry_sql = """format_string('"c%d": {"usd": %d, "note": "%s"}', n, n, repeat('x', 1000000))"""
    json_col = F.expr(
        f"'{{' || array_join(transform(sequence(1, id), n -> {entry_sql}), ',') || '}}'"
    )
    bronze_df = spark.range(megabytes, megabytes + 1, 1, 1).select(
        F.lit("north").alias("source_name"),
        F.explode(
            F.array(to_json_string(json_col) if encoded_twice else json_col)
        ).alias("raw_json_payload"),
        F.lit(at(1)).alias("extracted_at"),
    )
    prices_df = read_prices(
        bronze_df, create_df(spark, "source_catalog", [source("north")])
    )
    assert values(prices_df, "price", "reason") == [
        (n, None) for n in range(1, megabytes + 1)
    ]
