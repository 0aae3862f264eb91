"""A small dataset with a high proportion of edge cases.

All data is synthetic, including the intentionally malformed JSON.
"""

import json
import math
from decimal import Decimal
from random import Random

from pricelake.schemas import QUOTE_KEY
from tests.support import (
    NOW,
    at,
    attempt,
    delivery,
    metric,
    payload,
    quote,
    source,
    update,
)

COINS = [
    "oak",
    "Oak",
    "oak ",
    "",
    'el"m,x/y',
    "fir.$[0]",
    "\uffeeash",
    "🪙ash",
    "line\r\nbreak",
]
PRICE_TEXTS = [
    "1.5",
    "2",
    '"1.25"',
    '" 3e0 "',
    "0",
    '"0"',
    "false",
    "true",
    "null",
    "-2",
    "5e-11",
]
BAD_PRICE_TEXTS = ['""', "[]", "{}", '"NaN"', '"1,5"', '"1.5d"', "1e10", "[1]", '" "']
BAD_PAYLOADS = ["[1]", "17", "null", '"back soon"', '{"oak":null}', '{"oak":[]}']
INVALID_JSON_TEXTS = [
    None,
    "",
    '{"oak":{"usd":1',
    "<html>",
    '{"oak":{"usd":1}} and more',
]
HOURS = [0, 2.5, 6, 12, 18, 24 - 1 / 3.6e9]

CATALOG = [
    source("north", coins=COINS, currencies=["usd", "Eur", "USD"]),
    source("North", currencies=None, rate_limit=None),
    source(
        "east",
        "record",
        coins=["oak", COINS[4], "oak"],
        rate_limit={"requests_per_minute": 2},
    ),
    source("west", "record", coins=COINS[5:8], currencies=[]),
    source("south", currencies=["eur", None, "goldgrammes"]),
    source("blank", currencies=[]),
    source("nourl", base_url=None),
    source("nocoins", coins=None),
    source("noends", "record", endpoints={"assets": ""}),
    source("ticker", "Matrix"),
    source(
        "holes",
        None,
        coins_to_track=[
            None,
            {"id": None, "symbol": "X"},
            *[
                {"id": c, "symbol": s}
                for c, s in zip(COINS[3:], [" x ", "X", "", "y", "Y", " "])
            ],
        ],
    ),
]
SOURCES = [row["source_name"] for row in CATALOG[:6]] + ["ticker", "retired"]


def tables() -> dict[str, list[dict]]:
    rng = Random(7)
    quotes = _generate_quotes(rng)
    return {
        "source_catalog": CATALOG,
        "api_responses": _generate_attempts(rng),
        "landed_payloads": _generate_deliveries(rng),
        "bronze_payloads": _generate_payloads(rng),
        "price_updates": _generate_updates(rng, quotes),
        "silver_prices": quotes,
        "gold_metrics": _generate_metrics(rng),
        "quote_reviews": [
            dict(
                row,
                review_id=n,
                is_bad=rng.choice([True, False, None]),
                reviewed_at=NOW,
            )
            for n, row in enumerate(rng.choices(quotes, k=40))
        ],
    }


def _generate_entry(rng, is_dirty):
    price_texts = PRICE_TEXTS + (BAD_PRICE_TEXTS if is_dirty else [])
    keys = ["usd", "eur", "USD", "priceUsd", "priceUsd"] + (
        ["goldgrammes"] if is_dirty else []
    )
    return (
        "{"
        + ",".join(
            f'"{key}":{rng.choice(price_texts)}' for key in rng.choices(keys, k=4)
        )
        + "}"
    )


def _generate_document(rng, is_dirty):
    if is_dirty and rng.random() < 0.3:
        return rng.choice(BAD_PAYLOADS)
    coins = rng.choices(COINS, k=rng.randrange(6))
    text = (
        "{"
        + ", ".join(f"{json.dumps(c)}: {_generate_entry(rng, is_dirty)}" for c in coins)
        + "}"
    )
    return json.dumps(text) if rng.random() < 0.2 else text


def _generate_payloads(rng):
    rows = []
    for name in SOURCES:
        text = None
        for day in sorted(rng.sample(range(8, 13), 4)):
            is_dirty = day in (9, 12)
            if text is None or day == 10 or rng.random() < 0.7:
                text = _generate_document(rng, is_dirty)
            timestamps = [at(day), at(day + 1), at(day + 1, 0)] + [None] * is_dirty
            rows.append(payload(name, text, day, extracted_at=rng.choice(timestamps)))
    return rows


def _generate_deliveries(rng):
    rows = [
        delivery(
            delivery_id,
            rng.choice(SOURCES),
            (
                rng.choice(INVALID_JSON_TEXTS)
                if delivery_id % 9 == 0
                else _generate_document(rng, delivery_id % 3 == 0)
            ),
            day,
            extracted_at=at(day + rng.choice([-1, 0, 1])),
            landed_at=at(day, rng.uniform(0, 50)),
        )
        for delivery_id, day in enumerate(rng.choices([8, 11, 12, 16], k=60))
    ]
    return rows + rng.sample(rows, 10)


def _generate_attempts(rng):
    rows = []
    for day in (10, 11, 12, 14):
        for name in SOURCES:
            is_record = name in ("east", "west")
            start_hour = rng.choice([-24, 0, 0, 24]) + 2.5
            for ordinal in range(4 if is_record else 1):
                for attempt_number in rng.choice(
                    [(1,), (1, 2), (1, 2), (1, 2, 3), (2, 3)]
                ):
                    record_body = f'{{"data":{_generate_entry(rng, day == 12)}}}'
                    bodies = [
                        record_body if is_record else _generate_document(rng, day == 12)
                    ] * 25
                    rows.append(
                        attempt(
                            name,
                            rng.choice(bodies + INVALID_JSON_TEXTS + ["{}", "[]"]),
                            day,
                            ordinal,
                            attempt_number,
                            rng.choice([200] * 7 + [304, 429, 500, None]),
                            received_at=at(
                                day, start_hour + rng.choice([0, 0.5, 1, 1.5, 3]) / 60
                            ),
                            elapsed_ms=rng.choice([None, 5, 5, rng.randrange(900)]),
                        )
                    )
    return rows + rng.sample(rows, 10)


def _generate_quotes(rng):
    rates = {"USD": 1, "EUR": 0.9, "CHF": 0.8, "SEK": 10, "JPY": 150}
    source_currencies = [["USD", "EUR"]] * 4 + [
        ["USD"],
        ["EUR", "CHF"],
        ["CHF", "SEK"],
        ["JPY"],
    ]
    outliers = ["0", "-3", "0.0000000001", "9999999999.9999999999", "250", "1900"]
    rows = []
    for name, currencies in zip(SOURCES, source_currencies):
        for coin in ["oak", *rng.sample(COINS[1:], 3)]:
            for day in (7, 9, 10, 11, 12, 13):
                for hours in rng.sample(
                    HOURS, 5 if coin == "oak" else rng.randrange(3)
                ):
                    for currency in currencies:
                        price = round(
                            rates[currency] * rng.choice([100, 100, 100, 101, 120]), 4
                        )
                        if day in (9, 12) and rng.random() < 0.2:
                            price = rng.choice(outliers)
                        processed_at = rng.choice([None, at(day, hours), NOW])
                        row = quote(price, at(day, hours), coin, currency, name)
                        rows.append({**row, "processed_timestamp": processed_at})
    return rows


def _generate_updates(rng, quotes):
    prices = [100.0, 7.25, 0.0, -1.5, 5e-11, 4e-11, 1e10, math.nan, -math.inf, None]
    invalid_keys = [{name: None} for name in QUOTE_KEY] + [
        {"vs_currency": "GOLDGRAMMES"}
    ]
    overrides = (
        invalid_keys
        + [{"vs_currency": "GOLDGRÄMME"}, {"source_timestamp": at(15)}]
        + [{}] * 9
    )
    rows = [
        update(update_id, rng.choice(prices), None)
        | {name: row[name] for name in QUOTE_KEY}
        | rng.choice(overrides)
        for update_id, row in enumerate(rng.choices(rng.sample(quotes, 25), k=120))
    ]
    return rows + rng.sample(rows, 10)


def _generate_metrics(rng):
    rows = []
    prices = [90, 100, 110, 120, 135] * 9 + [None, 0, -4]
    for coin in COINS[:6]:
        for currency in ("USD", "EUR"):
            for day in range(-22, 13):
                price = 5 if coin == "" else rng.choice(prices)
                change_pct = Decimal(rng.choice([0, 1, 1, -1, 25]))
                overrides = {
                    "daily_change_pct": change_pct,
                    "volatility_pct": abs(change_pct) or None,
                }
                if rng.random() < 0.97 and day != 4:
                    rows.append(metric(day, price, coin, currency, **overrides))
    return rows
