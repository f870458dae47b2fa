"""Source system conventions and the default reporting calendar."""

from datetime import date, timedelta
from decimal import Decimal

from crewledger.months import add_months, period_name

# Sentinel end date that the source system uses for open-ended records.
OPEN_END = date(4712, 12, 31)

# Defaults that each site can override.
LANGUAGE = "US"
FISCAL_YEAR_FIRST_MONTH = 8
FULL_WEEK_HOURS = Decimal("37.5")

# Placeholders used during data entry when the real value is unknown.
PLACEHOLDER_BIRTH_DATE = date(1951, 1, 1)
PLACEHOLDER_EMAIL = "none@unknown.example"

# Reporting calendar. These are the default report arguments, fixed so that calls are reproducible.
# The CLI resolves them against the current date with ``resolve_calendar_defaults``.
RUN_DATE = date(2025, 8, 28)
RUN_MONTH_START = date(2025, 8, 1)
YEAR_BEFORE_RUN = date(2024, 8, 28)
LAST_MONTH_END = date(2025, 7, 31)
FIRST_EXTRACT_DATE = date(2025, 6, 30)
JOURNAL_PERIODS = ("2025-07", "2025-08")
CLOSED_PERIODS = ("2025-06", "2025-07")
STAFF_HISTORY_START = date(2005, 1, 1)
MOVEMENT_HISTORY_START = date(2015, 1, 1)
PAYROLL_HISTORY_START = date(2024, 8, 1)
FORECAST_START = date(2025, 6, 1)
HISTORY_LOAD_DATES = (date(2025, 1, 1), date(2025, 7, 1))
RETENTION_CUT_OFF = date(2025, 3, 1)


def resolve_calendar_defaults(today: date) -> dict:
    """Map each date-relative reporting calendar default to its value as of ``today``."""
    month_start = today.replace(day=1)
    periods = tuple(period_name(add_months(today, -offset)) for offset in (2, 1, 0))
    return {
        RUN_DATE: today,
        RUN_MONTH_START: today,
        FIRST_EXTRACT_DATE: today,
        YEAR_BEFORE_RUN: add_months(today, -12),
        LAST_MONTH_END: month_start - timedelta(1),
        FORECAST_START: month_start,
        JOURNAL_PERIODS: periods[1:],
        CLOSED_PERIODS: periods[:2],
    }
