"""Exact decimal arithmetic, and parsing and formatting of amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import nullifzero, regexp_replace, when, zeroifnull
from pyspark.sql.types import DecimalType

from crewledger.functions import ColumnOrName, as_column

AMOUNT = DecimalType(18, 4)
TOTAL_TYPE = DecimalType(28, 4)
CENTS_TYPE = DecimalType(26, 2)

# Strings that fit AMOUNT without rounding: no thousands separators or exponent, up to 4 decimals.
_AMOUNT_PATTERN = r"\A *[+-]?(?:[0-9]{1,12}(?:[.][0-9]{0,4})?|[.][0-9]{1,4}) *\z"


def is_amount(text: ColumnOrName) -> Column:
    """Check whether a string is a plain decimal number, ignoring leading and trailing spaces."""
    return as_column(text).rlike(_AMOUNT_PATTERN)


def parse_amount(text: ColumnOrName) -> Column:
    """Parse an amount exactly; null for malformed input that a plain cast might round or accept."""
    return when(is_amount(text), as_column(text).cast(AMOUNT))


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate: return the exact sum of the amounts matching ``where``, or 0 if there are none."""
    filtered_amount = amount if where is None else when(where, as_column(amount))
    return zeroifnull(F.sum(filtered_amount)).cast(TOTAL_TYPE)


def weighted_sum(amount: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate: return the exact sum of amounts times small integer weights; null for no values.

    Spark deserializes and reserializes each decimal aggregation buffer for every row. Summing the
    integer and fractional parts as two longs is much faster when an aggregation has many sums.
    """
    amount = as_column(amount)
    weight = as_column(weight)
    unit = _scale_unit(AMOUNT)
    integer_part = amount.cast("long")
    fractional_part = (amount * int(1 / unit)).cast("long") % int(1 / unit)
    return (F.sum(integer_part * weight) + F.sum(fractional_part * weight) * unit).cast(
        TOTAL_TYPE
    )


def to_cents(amount: ColumnOrName) -> Column:
    """Round to two decimal places, half away from zero."""
    return as_column(amount).cast(CENTS_TYPE)


def truncate_number(number: ColumnOrName, dtype: DecimalType) -> Column:
    """Truncate toward zero to the scale of ``dtype``."""
    number = as_column(number)
    return (number - number % _scale_unit(dtype)).cast(dtype)


def divide_truncated(
    dividend: ColumnOrName, divisor: ColumnOrName, dtype: DecimalType
) -> Column:
    """Divide exactly and truncate toward zero to the scale of ``dtype``; null for a zero divisor.

    Spark rounds a quotient to its own inferred scale, which can carry into the retained digits.
    Subtracting the remainder first makes the division exact.
    """
    dividend = as_column(dividend)
    divisor = nullifzero(divisor)
    return ((dividend - dividend % (divisor * _scale_unit(dtype))) / divisor).cast(
        dtype
    )


def divide_rounded(
    dividend: ColumnOrName, divisor: ColumnOrName, dtype: DecimalType
) -> Column:
    """Divide exactly and round once, half away from zero; null for a zero divisor."""
    widened_type = DecimalType(dtype.precision + 1, dtype.scale + 1)
    return divide_truncated(dividend, divisor, widened_type).cast(dtype)


def format_money(amount: ColumnOrName) -> Column:
    """Format with two decimals, a leading zero and no digit grouping: ``0.50``, ``1200.00``."""
    return to_cents(amount).cast("string")


def format_minimal(amount: ColumnOrName) -> Column:
    """Round to cents and format without redundant zeros: ``12.3``, ``-.5``, ``100``, ``0``."""
    without_trailing_zeros = regexp_replace(format_money(amount), r"[.]00$|0$", "")
    return regexp_replace(without_trailing_zeros, r"^(-?)0[.]", "$1.")


def _scale_unit(dtype: DecimalType) -> Decimal:
    return Decimal(1).scaleb(-dtype.scale)
