"""Display formats for report columns, independent of locale and time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import UNKNOWN_LABEL


def as_day(day: Column) -> Column:
    """Format a date as dd.MM.yyyy, e.g. 31.12.2024."""
    return F.format_string(
        "%02d.%02d.%04d", F.dayofmonth(day), F.month(day), F.year(day)
    )


def as_money(value: Column) -> Column:
    """Format an amount to two decimal places, e.g. 1,234.50, rounding half away from zero."""
    return F.format_number(F.round(value, 2), 2)


def as_count(value: Column) -> Column:
    """Format an integer with thousands separators, e.g. 1,234."""
    return F.format_number(value, 0)


def as_digits(value: Column) -> Column:
    """Format a year or numeric identifier without thousands separators."""
    return value.cast("string")


def as_yes_no(flag: Column) -> Column:
    """Format a boolean as 'Yes' or 'No', or 'Unknown' if null."""
    return as_label(F.when(flag, "Yes").when(~flag, "No"))


def as_percent(fraction: Column) -> Column:
    """Format a fraction as a percentage without thousands separators, e.g. 7.5%."""
    return F.concat((fraction * 100).cast("decimal(38,1)").cast("string"), F.lit("%"))


def as_label(text: Column) -> Column:
    """Return the text unchanged, or 'Unknown' if null."""
    return F.coalesce(text, F.lit(UNKNOWN_LABEL))
