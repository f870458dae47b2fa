"""Calendar month helpers on plain Python dates, used to name a job's partitions."""

from calendar import monthrange
from datetime import date


def last_day_of_month(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=monthrange(day.year, day.month)[1])


def month_starts(start_date: date, end_date: date) -> list[date]:
    """Return the first day of each month in the range, including the start and end months."""
    start_month, end_month = (
        day.year * 12 + day.month - 1 for day in (start_date, end_date)
    )
    return [
        date(index // 12, index % 12 + 1, 1)
        for index in range(start_month, end_month + 1)
    ]


def add_months(day: date, months: int) -> date:
    """Add ``months`` to a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


def period_name(day: date) -> str:
    """Return the name (``YYYY-MM``) of the monthly pay period containing ``day``."""
    return f"{day:%Y-%m}"
