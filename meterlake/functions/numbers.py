"""Numeric helpers for handling missing values and rounding doubles with decimal semantics."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_MB = 1e6
BYTES_PER_GB = 1e9
BYTES_PER_TB = 1e12


def nan_to_null(value: Column | str) -> Column:
    """Convert to double and replace NaN with null. Spark sorts NaN above all numbers, so ``NaN > 0``."""
    return F.nanvl(value, F.lit(None).cast("double"))


def floor_at_zero(value: Column) -> Column:
    """Clamp negative values to zero. Unlike ``greatest``, this preserves nulls."""
    return F.when(value <= 0, 0.0).otherwise(value)


def _to_millionths(value: Column) -> Column:
    """Scale to millionths and remove floating-point representation error: 1.005 becomes exactly 1005000.

    Integer-valued doubles sum exactly in any order up to 2**53, lose only their 16th digit beyond that and
    never overflow. This gives decimal results at the speed of primitive arithmetic.
    """
    scaled = value * 1e6
    return F.when(F.abs(scaled - F.rint(scaled)) < 1e-4, F.rint(scaled)).otherwise(
        scaled
    )


def round_half_up(value: Column, digits: int) -> Column:
    """Round to ``digits`` decimal places (at most five), with ties rounded away from zero."""
    return F.round(_to_millionths(value) / 10 ** (6 - digits)) / 10**digits


def rounded_mean(value: Column, digits: int) -> Column:
    """Aggregate the non-null values to their mean, rounded like :func:`round_half_up`."""
    return (
        F.round(
            F.try_divide(
                F.sum(_to_millionths(value)), F.count(value) * 10.0 ** (6 - digits)
            )
        )
        / 10**digits
    )


def parse_decimal(cell: Column) -> Column:
    """Parse a numeric string as a decimal with scale 24. Magnitudes of 1e13 or more return null."""
    return (
        F.when(F.abs(cell.cast("double")) < 1e-30, "0")
        .otherwise(cell)
        .try_cast("decimal(37,24)")
    )


def exact_mean(decimal_value: Column, double_value: Column, digits: int) -> Column:
    """Compute :func:`rounded_mean` in exact arithmetic, given the same values as decimals and as doubles.

    Falls back to the doubles for groups whose values or sum overflow the decimal type.
    """
    total = F.try_sum(decimal_value)
    count = F.nullif(F.count(decimal_value), F.lit(0))
    half_units = F.call_function(
        "div", F.abs(total), F.lit(Decimal(5).scaleb(-digits - 1))
    )
    units = F.call_function("div", half_units + count, 2 * count)
    exact = F.when(
        count == F.count(double_value),
        F.when(total < 0, -units).otherwise(units) / 10**digits,
    )
    return F.coalesce(exact, rounded_mean(double_value, digits))


def cents(dollars: Column) -> Column:
    """Convert dollars to whole cents, with ties rounded away from zero."""
    return F.rint(dollars * 100 + F.signum(dollars) * 1e-7)


def round_significant(value: Column, digits: int) -> Column:
    """Round to ``digits`` significant digits. Zero and infinity are unchanged."""
    shift = digits - 1 - F.least(F.floor(F.log10(F.abs(value))), F.lit(300))
    # Negative powers of ten are inexact as doubles, so use two factors, one of which is always 1.
    up, down = (
        F.pow(F.lit(10.0), F.least(F.greatest(places, F.lit(0)), F.lit(300)))
        for places in (shift, -shift)
    )
    return F.rint(value * up / down) / up * down


def without_trailing_zeros(value: Column) -> Column:
    """Format with up to six decimal places and no trailing zeros: 1.305, 1.2, 2."""
    return F.regexp_replace(F.format_string("%.6f", value), r"\.?0+$", "")
