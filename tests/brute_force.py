"""Brute-force reference implementations for tests, using plain loops and exact numbers."""

import json
import math
import re
import statistics
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import permutations

from pricelake.schemas import QUOTE_KEY, SERIES_KEY, SERIES_DAY_KEY

INVALID = object()


def decode(text):
    def reject_constant(name):
        raise ValueError(name)

    try:
        return json.loads(
            text, parse_constant=reject_constant, parse_float=Decimal, parse_int=Decimal
        )
    except (TypeError, ValueError):
        return INVALID


def encode(value) -> str:
    """Serialize a decoded value to JSON without losing numeric precision."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{json.dumps(key)}:{encode(v)}" for key, v in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(encode, value)) + "]"
    return str(value) if isinstance(value, Decimal) else json.dumps(value)


def decode_payload(text):
    value = decode(text)
    return decode(value) if isinstance(value, str) else value


def canonical_json(value):
    """Return a canonical string that two JSON values share if and only if they are equal."""
    if isinstance(value, dict):
        return (
            repr(sorted((key, canonical_json(member)) for key, member in value.items()))
            + "{}"
        )
    if isinstance(value, list):
        return repr([canonical_json(element) for element in value])
    return str(Fraction(value)) if isinstance(value, Decimal) else repr(value)


def rounded(number, places) -> Decimal:
    scaled = Fraction(number) * 10**places
    magnitude = math.floor(abs(scaled) + Fraction(1, 2))
    return Decimal(-magnitude if scaled < 0 else magnitude).scaleb(-places)


def select_fields(row, names):
    return tuple(row[name] for name in names)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def series_day(quote):
    return quote["source_timestamp"].date(), *select_fields(quote, SERIES_KEY)


def gold_metrics(prices, previous):
    """Return the five gold metrics for a day's prices, and whether a percentage overflowed."""
    mean = sum(map(Fraction, prices)) / len(prices)
    low = min(prices)
    high = max(prices)
    percentages = {
        "volatility_pct": (
            rounded(Fraction(high - low) / Fraction(low) * 100, 4) if low else None
        ),
        "daily_change_pct": rounded(
            (mean / Fraction(previous) - 1) * 100 if previous else 0, 4
        ),
    }
    overflows = [
        name for name, value in percentages.items() if value and abs(value) >= 10**6
    ]
    prices = {"avg_price": rounded(mean, 10), "min_price": low, "max_price": high}
    return prices | percentages | dict.fromkeys(overflows), bool(overflows)


class ReferenceWarehouse:
    """In-memory model of the bronze, silver and gold layers and their daily jobs."""

    def __init__(self, tables):
        self.sources = {row["source_name"]: row for row in tables["source_catalog"]}
        self.attempts = {
            select_fields(
                row, ["logical_date", "source_name", "ordinal", "attempt"]
            ): row
            for row in tables["api_responses"]
        }
        self.bronze = {
            (row["logical_date"], row["source_name"]): row
            for row in tables["bronze_payloads"]
        }
        self.silver = {
            select_fields(row, QUOTE_KEY): row for row in tables["silver_prices"]
        }
        self.gold = {
            select_fields(row, SERIES_DAY_KEY): row for row in tables["gold_metrics"]
        }
        self.logged_dates = sorted({key[0] for key in self.attempts})

    def answer(self, day, name, ordinal):
        for attempt in (1, 2):
            row = self.attempts.get((day, name, ordinal, attempt))
            if (
                row
                and (row["http_status"] or 400) < 400
                and decode(row["body"]) is not INVALID
            ):
                return row
        return None

    def ingest(self, day):
        for name, source in self.sources.items():
            is_matrix = source["provider"] == "matrix"
            coin_ids = [coin and coin["id"] for coin in source["coins_to_track"] or []]
            if (
                source["base_url"] is None
                or source["provider"] not in ("matrix", "record")
                or not (source["endpoints"] or {}).get(
                    "simple_price" if is_matrix else "assets"
                )
                or not coin_ids
                or None
                in coin_ids + ((source["vs_currencies"] or []) if is_matrix else [])
            ):
                continue
            responses = [
                self.answer(day, name, n)
                for n in range(1 if is_matrix else len(coin_ids))
            ]
            if None in responses:
                continue
            text = responses[0]["body"]
            if not is_matrix:
                bodies = [decode(response["body"]) for response in responses]
                if not all(isinstance(body, dict) for body in bodies):
                    continue
                text = encode(
                    {coin: body.get("data", {}) for coin, body in zip(coin_ids, bodies)}
                )
            self.bronze[day, name] = {
                "logical_date": day,
                "source_name": name,
                "raw_json_payload": text,
                "extracted_at": max(response["received_at"] for response in responses),
            }

    def prices(self, payload):
        """Yield (coin, currency, price) for each valid price, and None for an invalid payload or entry."""
        source = self.sources.get(payload["source_name"], {"provider": None})
        if source["provider"] == "record":
            price_fields = [("priceUsd", "USD")]
            missing_values = (None, 0, "", [], {})
        elif source["provider"] == "matrix":
            codes = (
                ["usd"] if source["vs_currencies"] is None else source["vs_currencies"]
            )
            price_fields = [(c.lower(), c.upper()) for c in codes if c is not None]
            missing_values = (None,)
        else:
            return
        document = decode_payload(payload["raw_json_payload"])
        if not isinstance(document, dict):
            yield None
            return
        for field, currency in price_fields:
            for coin, entry in document.items():
                value = entry.get(field) if isinstance(entry, dict) else INVALID
                if value in missing_values:
                    continue
                text = str(int(value) if isinstance(value, bool) else value).strip()
                is_valid = (
                    re.fullmatch(
                        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
                    )
                    and abs(float(text)) < 1e10
                    and len(currency) <= 10
                    and payload["extracted_at"]
                )
                yield (
                    (coin, currency, rounded(repr(float(text)), 10))
                    if is_valid
                    else None
                )

    def load(self, day, strict):
        """Load a date into silver; return the days that received quotes, or None if the load failed."""
        payloads = [row for row in self.bronze.values() if row["logical_date"] == day]
        parsed_prices = [(row, price) for row in payloads for price in self.prices(row)]
        if strict and any(price is None for _, price in parsed_prices):
            return None
        for row, price in parsed_prices:
            if price:
                key = (*price[:2], row["source_name"], row["extracted_at"])
                self.silver[key] = dict(zip(QUOTE_KEY, key), price=price[2])
        return {row["extracted_at"].date() for row, price in parsed_prices if price}

    def build(self, day, strict):
        quotes = [
            row for row in self.silver.values() if row["source_timestamp"].date() == day
        ]
        gold_rows = {}
        for key, rows in group_by(quotes, series_day).items():
            previous_avg = self.gold.get((day - timedelta(1), *key[1:]), {}).get(
                "avg_price"
            )
            metrics, has_overflow = gold_metrics(
                [row["price"] for row in rows], previous_avg
            )
            if strict and has_overflow:
                return
            gold_rows[key] = dict(zip(SERIES_DAY_KEY, key), **metrics)
        self.gold |= gold_rows


def unchanged_payloads(payloads):
    for rows in group_by(payloads, lambda row: row["source_name"]).values():
        rows.sort(key=lambda row: row["logical_date"])
        for previous_row, row in zip(rows, rows[1:]):
            old, new = (
                decode_payload(r["raw_json_payload"]) for r in (previous_row, row)
            )
            if (
                isinstance(new, dict)
                and new
                and canonical_json(old) == canonical_json(new)
            ):
                yield {
                    "logical_date": row["logical_date"],
                    "source_name": row["source_name"],
                    "previous_date": previous_row["logical_date"],
                    "entry_count": len(new),
                }


def positive_quotes(quotes):
    return [quote for quote in quotes if quote["price"] > 0]


def clipped_daily_average(quotes):
    for key, rows in group_by(positive_quotes(quotes), series_day).items():
        inliers, previous_inliers, rounds = (
            [Fraction(row["price"]) for row in rows],
            None,
            -1,
        )
        while inliers != previous_inliers:
            previous_inliers, rounds = inliers, rounds + 1
            mean, variance = statistics.mean(previous_inliers), statistics.pvariance(
                previous_inliers
            )
            inliers = [
                x
                for x in previous_inliers
                if (x - mean) ** 2 <= Fraction("2.576") ** 2 * variance
            ]
        yield dict(zip(SERIES_DAY_KEY, key)) | {
            "quote_count": len(rows),
            "kept_count": len(inliers),
            "rounds": rounds,
            "clipped_avg": float(mean),
        }


def source_trust_weights(quotes):
    sorted_quotes = sorted(
        positive_quotes(quotes), key=lambda quote: quote["source_timestamp"]
    )
    claim_groups = [
        {row["source_name"]: math.log(row["price"]) for row in rows}
        for rows in group_by(sorted_quotes, series_day).values()
    ]
    weights = defaultdict(lambda: 1.0)
    for _ in range(10):
        errors = defaultdict(list)
        for claims in (group for group in claim_groups if len(group) >= 3):
            consensus = statistics.fmean(
                claims.values(), [weights[name] for name in claims]
            )
            for name, claim in claims.items():
                errors[name].append(abs(claim - consensus))
        weights = {
            name: 1 / (statistics.fmean(source_errors) + 0.001)
            for name, source_errors in errors.items()
        }
    for name, weight in weights.items():
        yield {"source_name": name, "claim_count": len(errors[name]), "weight": weight}


def cross_rates_to_usd(quotes):
    for day, rows in group_by(
        positive_quotes(quotes), lambda row: row["source_timestamp"].date()
    ).items():
        ratios = defaultdict(list)
        snapshot_key = ["coin_id", "source_name", "source_timestamp"]
        for snapshot_quotes in group_by(
            rows, lambda row: select_fields(row, snapshot_key)
        ).values():
            for a, b in permutations(snapshot_quotes, 2):
                ratios[a["vs_currency"], b["vs_currency"]].append(
                    float(b["price"] / a["price"])
                )
        currencies = sorted({row["vs_currency"] for row in rows})
        routes = {"USD": (0, None, 1.0)}
        for hops in range(len(currencies)):
            for via in sorted(code for code in routes if routes[code][0] == hops):
                for code in currencies:
                    if code not in routes and (via, code) in ratios:
                        units_per_usd = routes[via][2] * statistics.median(
                            ratios[via, code]
                        )
                        routes[code] = (hops + 1, via, units_per_usd)
        for code in currencies:
            route = zip(("hops", "via", "units_per_usd"), routes.get(code, [None] * 3))
            yield {"metric_date": day, "vs_currency": code, **dict(route)}


def link_coin_aliases(catalog):
    coins = [
        c
        for row in catalog
        for c in row["coins_to_track"] or []
        if c and c["id"] is not None
    ]
    group_by_coin = {coin["id"]: {coin["id"]} for coin in coins}
    coins_by_symbol = group_by(
        coins, lambda coin: (coin["symbol"] or "").strip(" ").upper()
    )
    coins_by_symbol.pop("", None)
    for aliases in coins_by_symbol.values():
        merged = set().union(*(group_by_coin[coin["id"]] for coin in aliases))
        group_by_coin |= dict.fromkeys(merged, merged)
    for coin, group in group_by_coin.items():
        yield {"coin_id": coin, "group_id": min(group), "group_size": len(group)}


def usd_returns(gold):
    """Compute daily USD log returns, keyed by coin and then by date."""
    valid_rows = [
        row
        for row in gold
        if row["vs_currency"] == "USD" and (row["avg_price"] or 0) > 0
    ]
    prices = {
        (row["coin_id"], row["metric_date"]): row["avg_price"] for row in valid_rows
    }
    returns = defaultdict(dict)
    for (coin, day), price in prices.items():
        if previous_price := prices.get((coin, day - timedelta(1))):
            returns[coin][day] = math.log(price / previous_price)
    return returns
