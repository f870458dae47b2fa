"""Date functions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_format,
    date_from_unix_date,
    datediff,
    greatest,
    last_day,
    lit,
    month,
    trunc,
    when,
    year,
)

from crewledger.functions import ColumnOrName, as_column
from crewledger.settings import FISCAL_YEAR_FIRST_MONTH

DAY_FIRST_FORMAT = "dd/MM/yyyy"


def format_date(day: ColumnOrName, pattern: str = DAY_FIRST_FORMAT) -> Column:
    """Format a date as a string, using a day-first pattern by default."""
    return date_format(day, pattern)


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(day, "month")


def epoch_month(day: ColumnOrName) -> Column:
    """Return the number of calendar months since January 1970, for month arithmetic and ranges."""
    return (year(day) - 1970) * 12 + month(day) - 1


def epoch_month_start(month_index: ColumnOrName) -> Column:
    """Return the first day of the month for an ``epoch_month`` value."""
    return add_months(date_from_unix_date(lit(0)), as_column(month_index))


def epoch_month_end(month_index: ColumnOrName) -> Column:
    """Return the last day of the month for an ``epoch_month`` value."""
    return last_day(epoch_month_start(month_index))


def shift_months(day: ColumnOrName, months: int) -> Column:
    """Add whole months, preserving month ends (the last day of February + 1 is 31 March)."""
    shifted = add_months(day, months)
    return when(as_column(day) == last_day(day), last_day(shifted)).otherwise(shifted)


def fiscal_year(
    day: ColumnOrName, first_month: int = FISCAL_YEAR_FIRST_MONTH
) -> Column:
    """Return the calendar year in which the date's fiscal year starts."""
    return year(add_months(day, 1 - first_month))


def days_between_inclusive(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the days from ``start`` to ``end`` inclusive; 0 if reversed or either is null."""
    return greatest(datediff(end, start) + 1, lit(0))


def full_years(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count completed years from ``start`` to ``end``; 29 February falls back to the 28th."""
    years = year(end) - year(start)
    return years - (add_months(start, years * 12) > as_column(end)).cast("int")
