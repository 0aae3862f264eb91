"""Gold-layer metric formulas, computed exactly and rounded once, half away from zero.

Spark rounds a decimal quotient once, to a scale derived from the operand types. The casts here
make that scale match the one stored in gold. ``avg`` would round twice and keep too few decimal
places to measure the change in a very small price.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.schemas import PERCENT, PRICE

_WIDE_DECIMAL_TYPE = "decimal(38,10)"
_COUNT_DECIMAL_TYPE = "decimal(17,0)"


def mean_price(total: Column, count: Column) -> Column:
    """Return the mean price, ``total / count``, to 10 decimal places."""
    return (total.cast(_WIDE_DECIMAL_TYPE) / count.cast(_COUNT_DECIMAL_TYPE)).cast(
        PRICE
    )


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return a percentage to 4 decimal places; null on division by zero or if it reaches 1e6."""
    ratio = F.try_divide(
        numerator.cast(_WIDE_DECIMAL_TYPE), denominator.cast(_WIDE_DECIMAL_TYPE)
    )
    return (ratio.try_cast("decimal(10,6)") * 100).cast(PERCENT)


def volatility_pct(low: Column, high: Column) -> Column:
    """Return the price range as a percentage of ``low``; null if ``low`` is 0 or on overflow."""
    return percentage(high - low, low)


def daily_change_pct(total: Column, count: Column, previous_avg: Column) -> Column:
    """Return the unrounded mean's percent change; 0 for a null or zero base, null on overflow."""
    baseline_total = previous_avg * count.cast(_COUNT_DECIMAL_TYPE)
    difference = total.cast("decimal(37,10)") - baseline_total.cast("decimal(37,10)")
    return F.when(previous_avg != 0, percentage(difference, baseline_total)).otherwise(
        F.lit(0).cast(PERCENT)
    )
