"""Column expressions for counts, monetary amounts and ratios.

Amounts are represented as cents in 64-bit integers, so sums are exact and independent of row
order. They are converted to decimals only for output.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, floor, lit, signum, when

# Maximum amount for a single spend row: the limit of decimal(12,2) dollars.
MAX_ROW_CENTS = 10**12 - 1
RATIO_DIGITS = 10


def checked_count(count: Column) -> Column:
    """Cast a count to a 32-bit integer. Return null on overflow."""
    return when(count.between(-(2**31), 2**31 - 1), count).cast("int")


def checked_cents(cents: Column) -> Column:
    """Return ``cents``, or null if it is out of range for a single spend row."""
    return when(cents.between(-MAX_ROW_CENTS, MAX_ROW_CENTS), cents)


def rounded_cents(dollars: Column) -> Column:
    """Round floating-point dollars to cents, half away from zero; null if non-finite or too large.

    Rounding follows the decimal representation, so 1.005 gives 101 even though the nearest double
    is just below 1.005. Comparing against the double nearest to the half cent achieves this
    without string formatting.
    """
    abs_dollars = F.abs(dollars)
    floor_cents = floor(abs_dollars * 100)
    cents = floor_cents + (abs_dollars >= (floor_cents + 0.5) / 100).cast("bigint")
    return when(
        abs_dollars < (MAX_ROW_CENTS + 0.5) / 100,
        cents * signum(dollars).cast("bigint"),
    )


def cents_to_usd(cents: Column | str, precision: int = 18) -> Column:
    """Convert cents to ``decimal(precision,2)`` dollars. Return null on overflow."""
    return _scale_to_decimal(
        col(cents) if isinstance(cents, str) else cents, precision, 2
    )


def usd_to_cents(dollars: Column) -> Column:
    """Convert decimal dollars to integer cents."""
    return (dollars * 100).cast("bigint")


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def safe_divide(numerator: Column, divisor: Column) -> Column:
    """Divide without rounding. Return 0 unless the divisor is positive."""
    return when(divisor > 0, numerator / divisor).otherwise(0.0)


def rounded_cpc(cents: Column, clicks: Column, wide: bool = False) -> Column:
    """Compute cost per click in dollars to four decimal places. Set ``wide`` for aggregates."""
    return _rounded_quotient(cents, 10**2, clicks, places=4, wide=wide)


def rounded_ctr(clicks: Column, impressions: Column, wide: bool = False) -> Column:
    """Compute click-through rate to six decimal places. Set ``wide`` for aggregates."""
    return _rounded_quotient(clicks, 10**6, impressions, places=6, wide=wide)


def _rounded_quotient(
    numerator: Column, factor: int, divisor: Column, places: int, wide: bool
) -> Column:
    """Return a decimal with unscaled value ``numerator * factor / divisor`` and scale ``places``.

    Rounds half away from zero. Integer division avoids the double rounding of decimal and
    floating-point division. The result is 0 unless the divisor is positive, and null on overflow.
    """
    integer_type = "decimal(19,0)" if wide else "bigint"
    numerator = numerator.cast(integer_type)
    divisor = divisor.cast(integer_type)
    rounding_offset = when(numerator < 0, -divisor).otherwise(divisor)
    unscaled = call_function(
        "div", numerator * (2 * factor) + rounding_offset, divisor * 2
    )
    if wide:
        unscaled = when(
            F.abs(numerator) * factor < divisor * 10**RATIO_DIGITS, unscaled
        )
    return _scale_to_decimal(
        when(divisor > 0, unscaled).otherwise(0), RATIO_DIGITS, places
    )


def _scale_to_decimal(unscaled: Column, precision: int, places: int) -> Column:
    scaled = unscaled.cast("decimal(19,0)") * lit(Decimal(1).scaleb(-places))
    return scaled.try_cast(f"decimal({precision},{places})")
