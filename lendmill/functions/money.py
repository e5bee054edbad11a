"""Sums and half-up rounding that do not depend on how the rows are partitioned.

Summing doubles such as 0.1 in a different order changes the low-order bits, which can round a mean
the wrong way. An *exact sum* is therefore a struct of whole hundredths, which doubles add exactly
up to 2**53, and a remainder (``rest``), which is zero for typical amounts. Unlike a decimal sum, it
uses primitive arithmetic, cannot overflow and propagates NaN.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, struct, try_divide, when

# Larger values go entirely into the remainder, so one outlier cannot cause precision loss in the summed hundredths.
_LARGE_VALUE_THRESHOLD = 1e13


def exact_sum(value: Column) -> Column:
    """Aggregate values into an exact sum. Nulls are skipped."""
    hundredths = when(
        F.abs(value) < _LARGE_VALUE_THRESHOLD, rint(value * 100)
    ).otherwise(0.0)
    return struct(
        F.sum(hundredths).alias("hundredths"),
        F.sum(value - hundredths / 100).alias("rest"),
    )


def merge_sums(partial_sums: Column) -> Column:
    """Aggregate partial exact sums into one."""
    return struct(
        F.sum(partial_sums["hundredths"]).alias("hundredths"),
        F.sum(partial_sums["rest"]).alias("rest"),
    )


def sum_to_number(total: Column) -> Column:
    """Convert an exact sum to an unrounded number."""
    return total["hundredths"] / 100 + total["rest"]


def rounded_sum(total: Column, divisor: Column | int = 1) -> Column:
    """Return an exact sum, or its mean over ``divisor`` rows, rounded half-up to two decimal places."""
    hundredths = total["hundredths"] + F.round(total["rest"] * 100, 6)
    return F.round(hundredths / divisor) / 100


def rounded_ratio(
    numerator: Column, denominator: Column, decimal_places: int
) -> Column:
    """Return the ratio of two integers rounded half-up, or null if the denominator is zero.

    Scaling before dividing makes rounding ties end in .5, which a double represents exactly.
    """
    scale = float(10**decimal_places)
    return F.round(try_divide(numerator * scale, denominator)) / scale
