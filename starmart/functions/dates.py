"""Date keys and calendar periods, independent of the session's time zone and locale."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unix epoch falls on a Thursday; this offset aligns weeks to start on Monday.
_DAYS_SINCE_MONDAY = 3


def date_key(day: Column | str) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def local_timestamp(text: str | None) -> Column:
    """Return a timestamp literal without a time zone, matching the source's timestamps."""
    return F.lit(text).cast("timestamp_ntz")


@dataclass(frozen=True)
class Grain:
    """A calendar granularity, measured in either days or months.

    Periods are numbered consecutively, so offsets ("twelve months earlier") and ranges ("every
    week in between") reduce to integer arithmetic.
    """

    name: str
    days: int = 0
    months: int = 0

    def number(self, day: Column | str) -> Column:
        """Return the number of the period containing `day`."""
        if self.days:
            return F.floor((F.unix_date(day) + _DAYS_SINCE_MONDAY) / self.days).cast(
                "int"
            )
        return F.floor((F.year(day) * 12 + F.month(day) - 1) / self.months).cast("int")

    def first_day(self, period: Column) -> Column:
        """Return the start date for a period number."""
        if self.days:
            return F.date_from_unix_date(period * self.days - _DAYS_SINCE_MONDAY)
        return F.add_months(F.expr("DATE '0000-01-01'"), period * self.months)

    def last_day(self, period: Column) -> Column:
        """Return the inclusive end date for a period number."""
        return F.date_sub(self.first_day(period + 1), 1)


DAY = Grain("day", days=1)
WEEK = Grain("week", days=7)
MONTH = Grain("month", months=1)
QUARTER = Grain("quarter", months=3)
YEAR = Grain("year", months=12)
