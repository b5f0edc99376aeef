"""Calendar expressions on a non-leap year (day of year 1..365)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyday.constants import MEASURES, MONTH_ABBR

# Any non-leap year serves; day-of-year ordinals are the same in all of them.
_NON_LEAP_START = "2025-01-01"


def date_of_day(day_of_year: Column) -> Column:
    return F.date_add(F.to_date(F.lit(_NON_LEAP_START)), (day_of_year - 1).cast("int"))


def month_of_day(day_of_year: Column) -> Column:
    return F.month(date_of_day(day_of_year))


def day_of_month_of_day(day_of_year: Column) -> Column:
    return F.dayofmonth(date_of_day(day_of_year))


def month_abbr(month: Column) -> Column:
    """Jan..Dec for month 1..12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBR]), month.cast("int"))


def month_length(month: Column) -> Column:
    """Days of the month in a non-leap year."""
    return F.element_at(F.array(*[F.lit(n) for n in (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)]),
                        month.cast("int"))


def one_hour_later(readings: DataFrame, keys, moving) -> DataFrame:
    """``readings`` with the measures ``moving`` taken from the hour before; the year's first hour takes the last one's.

    Runs inside the series partitioning; each series needs all its hours.
    """
    year = Window.partitionBy(*keys).orderBy("day_of_year", "hour")
    whole = year.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    moved = {m: F.coalesce(F.lag(m).over(year), F.last(m).over(whole)) for m in MEASURES if m in moving}
    return readings.select(*[moved[c].alias(c) if c in moved else F.col(c) for c in readings.columns])
