"""Exact decimal arithmetic for prices, totals and means."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

PRICE_TYPE = DecimalType(10, 2)
TOTAL_TYPE = DecimalType(18, 2)


def line_total(
    quantity: Column, price: Column, result_type: DecimalType = PRICE_TYPE
) -> Column:
    """Multiply quantity by the unrounded price and round once to cents, half away from zero."""
    return (quantity * price).cast(result_type)


def money_sum(amount: Column | str) -> Column:
    """Aggregate ``amount`` to its sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def exact_quotient(
    numerator: Column, denominator: Column, result_type: DecimalType = PRICE_TYPE
) -> Column:
    """Divide by a count and round once, half away from zero; return null if the count is 0.

    Spark's decimal division and ``avg`` round to a few extra places first, so rounding their
    result can be off by a cent. Integer division avoids this double rounding.
    """
    scale_factor = 10**result_type.scale
    doubled = F.abs(numerator).cast(DecimalType(28, 4)) * (2 * scale_factor)
    magnitude = F.call_function(
        "div", doubled + denominator, F.nullif(denominator * 2, F.lit(0))
    )
    signed = F.when(numerator < 0, -magnitude).otherwise(magnitude)
    return (signed.cast(DecimalType(20, 0)) / scale_factor).cast(result_type)


def money_mean(amount: Column | str, result_type: DecimalType = PRICE_TYPE) -> Column:
    """Aggregate ``amount`` to its exact mean, rounded once to cents; null if it has no values."""
    return exact_quotient(F.sum(amount), F.count(amount), result_type)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
