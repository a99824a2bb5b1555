"""Column expressions for counts and monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.text import extract_full_match

# Monetary amounts have four decimal places; a tick is the smallest increment (0.0001).
TICKS_PER_UNIT = 10_000.0

# Computed values this close to zero are treated as floating-point error.
ZERO_TOLERANCE = 1e-6


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def or_zero(number: Column) -> Column:
    """Replace null with zero."""
    return F.coalesce(number, F.lit(0))


def parse_count(text: Column) -> Column:
    """Parse a 64-bit integer such as ``3``, ``3.0`` or ``-1``. Return null for invalid input."""
    return F.substring_index(
        extract_full_match(text, r"[+-]?[0-9]++(?:\.0*+)?+"), ".", 1
    ).try_cast("bigint")


def parse_amount(text: Column) -> Column:
    """Parse a number such as ``-1249.9``, with no thousands separators or exponent. Return null for invalid input."""
    return finite(
        extract_full_match(text, r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)").cast("double")
    )


def round_half_even(number: Column, decimals: int) -> Column:
    """Round half to even by scaling, rounding and scaling back, as NumPy does. Never returns negative zero."""
    scale = 10.0**decimals
    return F.rint(number * scale) / scale + 0.0


def snap_to_zero(number: Column, tolerance: float = ZERO_TOLERANCE) -> Column:
    """Replace values within ``tolerance`` of zero with zero."""
    return F.when(F.abs(number) <= tolerance, 0.0).otherwise(number)


def to_ticks(amount: Column) -> Column:
    """Convert an amount to a whole number of ticks.

    Doubles add integers exactly up to 2**53, so sums of ticks do not depend on partitioning.
    They are also much faster than decimal sums and cannot overflow.
    """
    return F.rint(amount * TICKS_PER_UNIT)


def from_ticks(ticks: Column) -> Column:
    """Convert ticks back to a monetary amount."""
    return ticks / TICKS_PER_UNIT


def money_sum(amount_col: str) -> Column:
    """Return an aggregate for the exact sum of a monetary column, or 0 if all values are null."""
    return from_ticks(or_zero(F.sum(to_ticks(F.col(amount_col)))))


def running_total_measures(amount: Column, decimals: int = 4) -> list[Column]:
    """Split an amount into the two measures of a persistent running total that supports retractions.

    ``money`` is a decimal, so retracting even a very large erroneous amount leaves no rounding error.
    Amounts that overflow the decimal type go into ``excess``.
    """
    decimal_amount = amount.try_cast(f"decimal(26, {decimals})")
    return [
        or_zero(decimal_amount).alias("money"),
        or_zero(F.when(decimal_amount.isNull(), amount)).alias("excess"),
    ]


def running_total() -> Column:
    """Combine the summed ``running_total_measures`` columns into a single amount."""
    return F.col("money").cast("double") + F.col("excess")


def amount_per_item(amount: Column, item_count: Column) -> Column:
    """Return the amount per item rounded to two decimals, or null if the item count is zero or null."""
    return round_half_even(F.try_divide(amount, item_count), 2)
