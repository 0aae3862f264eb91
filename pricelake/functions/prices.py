"""Reading prices and currency codes, and the limits that silver puts on them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.schemas import MAX_CURRENCY_LENGTH, PRICE, PRICE_LIMIT

_DECIMAL_PATTERN = (
    r"(?U)\A\s*([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*\z"
)


def parse_json_number(value: Column) -> Column:
    """Read a variant number, decimal string or boolean as a double; null for anything else."""
    decimal_text = F.regexp_extract(
        F.try_variant_get(value, "$", "string"), _DECIMAL_PATTERN, 1
    )
    return F.when(
        F.schema_of_variant(value) == "STRING", decimal_text.try_cast("double")
    ).otherwise(F.try_variant_get(value, "$", "double"))


def is_blank(value: Column) -> Column:
    """True for the variants by which record sources say that they have no price."""
    return F.to_json(value).isin("0", "0.0", "-0.0", "false", '""', "[]", "{}")


def to_stored_price(number: Column) -> Column:
    """Round a double's shortest spelling half away from zero to 10 places; null if it won't fit."""
    return F.when(F.abs(number) < PRICE_LIMIT, number.try_cast(PRICE))


def is_currency_too_long(code: Column | str) -> Column:
    """True for a code with more characters than silver can store."""
    return F.length(code) > MAX_CURRENCY_LENGTH


def currency_field(code: Column) -> Column:
    """Pair the member that holds a configured code's price with the code that silver stores."""
    return F.struct(F.lower(code).alias("member"), F.upper(code).alias("vs_currency"))


def percent_change(price: str, base: str) -> Column:
    """The unrounded percentage by which a price exceeds a positive one; exactly 0 if equal."""
    return (
        (F.col(price) - F.col(base)).cast("double") / F.col(base).cast("double") * 100
    )


def price_ratio(price: str, base: str) -> Column:
    """One price divided by a positive other, as a double.

    Both are taken in units of their last place. These whole numbers are exact doubles up to a price
    of about 900,000, so equal ratios come out equal, which a plain cast would not ensure.
    """
    return (F.col(price) * 10**10).cast("double") / (F.col(base) * 10**10).cast(
        "double"
    )


def ratio_sort_key(smaller: Column, larger: Column) -> Column:
    """An array that sorts exactly as ``smaller / larger`` does, for positive prices.

    Two such ratios can agree in their first 39 places, more than a decimal holds, so the quotient
    is taken by long division in three pieces of 14 digits.
    """
    pieces, remainder = [], smaller
    for _ in range(3):
        scaled = remainder * F.lit(10**14).cast("decimal(15,0)")
        pieces.append(F.call_function("div", scaled, larger))
        remainder = scaled % larger
    return F.array(*pieces)
