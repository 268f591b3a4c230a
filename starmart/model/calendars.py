"""Calendar tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import DAY, YEAR, date_key

CALENDAR_DATE = "calendar_date"
SATURDAY = 6


def build_calendar_for_dates(df: DataFrame, date_cols: Sequence[str]) -> DataFrame:
    """Build a calendar with one row per day, covering the full years spanned by `date_cols`."""
    return build_calendar_for_years(years_spanned(df, date_cols))


def years_spanned(df: DataFrame, date_cols: Sequence[str]) -> DataFrame:
    """Return one row per `year`, from the earliest to the latest found in `date_cols`."""
    dates = F.array(*date_cols)
    bounds_df = df.agg(
        YEAR.number(F.min(F.array_min(dates))).alias("first"),
        YEAR.number(F.max(F.array_max(dates))).alias("last"),
    )
    return bounds_df.select(F.explode(F.sequence("first", "last")).alias("year"))


def build_calendar_for_years(years_df: DataFrame) -> DataFrame:
    """Build a calendar with one row per day for each `year` in `years_df`."""
    year = F.col("year")
    day_numbers = F.sequence(
        DAY.number(YEAR.first_day(year)), DAY.number(YEAR.last_day(year))
    )
    day = DAY.first_day(F.col("day"))
    # Formatting uses the session time zone; a mid-month date cannot shift into another month.
    month_name = F.date_format(F.date_add(F.trunc(day, "month"), 14), "MMMM")
    iso_weekday = F.weekday(day) + 1
    return years_df.select(F.explode(day_numbers).alias("day")).select(
        date_key(day).alias("date_key"),
        day.alias(CALENDAR_DATE),
        F.year(day).alias("calendar_year"),
        F.quarter(day).alias("quarter_no"),
        F.month(day).alias("month_no"),
        month_name.alias("month_name"),
        F.trunc(day, "month").alias("month_start"),
        F.dayofmonth(day).alias("day_no"),
        F.extract(F.lit("YEAROFWEEK"), day).alias("iso_year"),
        F.weekofyear(day).alias("iso_week"),
        iso_weekday.alias("iso_weekday"),
        (iso_weekday >= SATURDAY).alias("is_weekend"),
    )
