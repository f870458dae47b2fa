"""Pay rates derived from annual salary, weekly hours and working days per week.

All rates use exact decimal arithmetic and are null when a divisor is zero.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import ceil, when, zeroifnull
from pyspark.sql.types import DecimalType

from crewledger.functions import ColumnOrName, as_column
from crewledger.functions.numbers import (
    divide_rounded,
    divide_truncated,
    truncate_number,
)
from crewledger.settings import FULL_WEEK_HOURS

WEEKS_PER_YEAR = 52

_MONEY_TYPE = DecimalType(18, 2)
_DAILY_HOURS_TYPE = DecimalType(10, 2)


def contractual_hours(hours: ColumnOrName) -> Column:
    """Round weekly hours to one decimal place."""
    return as_column(hours).cast(DecimalType(6, 1))


def hours_per_day(hours: ColumnOrName, days: ColumnOrName) -> Column:
    """Return average daily hours, rounded to four decimal places and then truncated to two.

    Null hours are treated as 0.
    """
    average = divide_rounded(zeroifnull(hours), days, DecimalType(10, 4))
    return truncate_number(average, _DAILY_HOURS_TYPE)


def holiday_cost_per_day(
    salary: ColumnOrName,
    hours: ColumnOrName,
    days: ColumnOrName,
    weeks: int = WEEKS_PER_YEAR,
) -> Column:
    """Multiply the hourly rate by the daily hours (truncated to two decimals without rounding).

    Positive costs are rounded to cents and negative costs are truncated to cents.
    """
    annual_hours = contractual_hours(hours) * weeks
    numerator = as_column(salary) * divide_truncated(hours, days, _DAILY_HOURS_TYPE)
    cost = divide_truncated(numerator, annual_hours, DecimalType(19, 3))
    return when(cost > 0, cost.cast(_MONEY_TYPE)).otherwise(
        ceil(cost, 2).cast(_MONEY_TYPE)
    )


def fte_salary(
    salary: ColumnOrName,
    hours: ColumnOrName,
    fte_hours: Decimal | int = FULL_WEEK_HOURS,
) -> Column:
    """Scale a salary from contractual hours to its full-time equivalent, rounded to cents."""
    return divide_rounded(
        as_column(salary) * Decimal(fte_hours), contractual_hours(hours), _MONEY_TYPE
    )
