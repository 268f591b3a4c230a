"""Time series of measures: gap filling, running totals and prior-period comparisons.

Fact rows without a date are excluded. Calendar filters are applied last, so that calculations for
March can still use January's data. Every window runs over one series of pre-aggregated periods,
so its size is bounded by the length of the calendar.
"""

from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.errors import ModelError
from starmart.functions.dates import DAY, Grain
from starmart.functions.numbers import or_zero
from starmart.model.calendars import CALENDAR_DATE
from starmart.model.definition import Model
from starmart.model.evaluation import evaluate
from starmart.model.joins import Columns, output_names, join_related_columns
from starmart.model.measures import Condition, is_not_null
from starmart.model.relationships import table_of
from starmart.operators.periods import PERIOD, fill_gaps, period_span

DAYS_IN_52_WEEKS = 364


@dataclass(frozen=True)
class TimeSeries:
    """One time series for each combination of `by`, over a calendar table at a given grain.

    The output column named by `label` holds each period's start date.
    """

    model: Model
    calendar: str
    grain: Grain
    label: str
    by: Columns = ()
    filters: Sequence[Condition] = ()

    def trend(self, *measures: str) -> DataFrame:
        """Return the measures for every calendar period; sums and counts are 0 in empty periods."""
        return self._shown(self._dense(measures))

    def to_date(self, measure: str, reset_grains: Mapping[str, Grain]) -> DataFrame:
        """Return the measure per period, with a period-to-date total for each of `reset_grains`."""
        if not self.model.measure(measure).is_additive:
            raise ModelError(f"'{measure}' does not add up over periods")
        period_start = self.grain.first_day(F.col(PERIOD))
        running_totals = {
            name: F.sum(measure).over(
                Window.partitionBy(
                    *self._keys, reset_grain.number(period_start)
                ).orderBy(PERIOD)
            )
            for name, reset_grain in reset_grains.items()
        }
        return self._shown(self._dense([measure]).withColumns(running_totals))

    def with_earlier(self, measure: str, offsets: Mapping[str, int]) -> DataFrame:
        """Return the measure per period with its lagged values; null before the calendar starts."""
        lags = {
            name: F.lag(measure, offset).over(self._series)
            for name, offset in offsets.items()
        }
        return self._shown(self._dense([measure]).withColumns(lags))

    def with_last_year(
        self, measure: str, same_date_col: str, same_weekday_col: str
    ) -> DataFrame:
        """Return the daily measure with its values for the same date and weekday a year earlier.

        Days without facts are omitted, which keeps the output small for many sparse series.
        29 February is compared with 28 February.
        """
        if self.grain != DAY:
            raise ModelError("comparing single days needs a daily series")

        def lag_days(days: int) -> Column:
            value = F.max(measure).over(self._series.rangeBetween(-days, -days))
            return F.when(
                F.col(PERIOD) - days >= F.col("_first"), self._filled(measure, value)
            )

        day = DAY.first_day(F.col(PERIOD))
        spans_leap_day = F.datediff(day, F.add_months(day, -12)) == 366
        prior_year_columns = {
            same_date_col: F.when(spans_leap_day, lag_days(366)).otherwise(
                lag_days(365)
            ),
            same_weekday_col: lag_days(DAYS_IN_52_WEEKS),
        }
        sparse_df = self._sparse([measure]).withColumn("_first", self._span["first"])
        return self._shown(sparse_df.withColumns(prior_year_columns).drop("_first"))

    @property
    def _keys(self) -> list[str]:
        return list(output_names(self.by))

    @property
    def _series(self):
        return Window.partitionBy(*self._keys).orderBy(PERIOD)

    @property
    def _span(self) -> Column:
        return period_span(self.model.tables[self.calendar], CALENDAR_DATE, self.grain)

    @property
    def _period_column(self) -> str:
        return f"{self.calendar}.{PERIOD}"

    def _model_with_periods(self) -> Model:
        df = self.model.tables[self.calendar].withColumn(
            PERIOD, self.grain.number(CALENDAR_DATE)
        )
        return replace(
            self.model, tables=ChainMap({self.calendar: df}, self.model.tables)
        )

    def _is_on_calendar(self, condition: Condition) -> bool:
        return all(table_of(column) == self.calendar for column in condition.columns)

    def _sparse(self, measures: Sequence[str]) -> DataFrame:
        by = {**output_names(self.by), PERIOD: self._period_column}
        filters = [
            condition
            for condition in self.filters
            if not self._is_on_calendar(condition)
        ]
        has_date = is_not_null(self._period_column)
        return evaluate(self._model_with_periods(), measures, by, [*filters, has_date])

    def _dense(self, measures: Sequence[str]) -> DataFrame:
        span = self._span
        dense_df = fill_gaps(
            self._sparse(measures), self._keys, span["first"], span["last"]
        )
        return dense_df.withColumns(
            {name: self._filled(name, F.col(name)) for name in measures}
        )

    def _filled(self, name: str, value: Column) -> Column:
        measure = self.model.measure(name)
        return or_zero(value) if measure.is_additive or measure.is_count else value

    def _shown(self, df: DataFrame) -> DataFrame:
        if filters := [
            condition for condition in self.filters if self._is_on_calendar(condition)
        ]:
            model = self._model_with_periods()
            periods_df = join_related_columns(
                model, self.calendar, [self._period_column], filters
            )
            df = df.join(periods_df, PERIOD, "left_semi")
        value_columns = [
            name for name in df.columns if name not in (*self._keys, PERIOD)
        ]
        label = self.grain.first_day(F.col(PERIOD)).alias(self.label)
        return df.select(*self._keys, label, *value_columns)
