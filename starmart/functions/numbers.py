"""Monetary arithmetic, using decimals so that totals never depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price times discount has four decimal places; freight, targets and stock values have two.
AMOUNT = "decimal(38,4)"
MONEY = "decimal(38,2)"
WHOLE_NUMBER = "decimal(38,0)"


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def amount(value: Column | str) -> Column:
    """Cast a total to the warehouse's amount type, replacing null (an empty sum) with 0."""
    return or_zero(value).cast(AMOUNT)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0 or either operand is null."""
    return F.try_divide(_as_double(numerator), _as_double(denominator))


def exact_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two amounts to `scale` decimal places, rounding half away from zero.

    Spark's decimal division first rounds the quotient to six places, so a value just below a half
    can end up rounded up. Subtracting the remainder before dividing avoids this double rounding.
    """
    numerator_units, denominator_units = (
        to_minor_units(F.abs(operand), 4) for operand in (numerator, denominator)
    )
    dividend = numerator_units * (2 * 10**scale) + denominator_units
    divisor = denominator_units * 2
    scaled_quotient = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor)
    magnitude = (scaled_quotient / 10**scale).cast(f"decimal(32,{scale})")
    return F.when((numerator < 0) != (denominator < 0), -magnitude).otherwise(magnitude)


def to_minor_units(value: Column, scale: int) -> Column:
    """Convert a value with up to `scale` decimal places to integer minor units, such as cents."""
    return (value * 10**scale).cast(WHOLE_NUMBER)


def _as_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")
