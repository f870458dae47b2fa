"""Column expressions for the fields of a general ledger line."""

from pyspark.sql import Column
from pyspark.sql.functions import instr, lit, when

from crewledger.functions import ColumnOrName, as_column
from crewledger.functions.dates import format_date, shift_months
from crewledger.functions.text import concat_text, substring_text
from crewledger.settings import FISCAL_YEAR_FIRST_MONTH

DEBIT_TAG = "+"
CREDIT_TAG = "-"


def debit_credit(amount: ColumnOrName, tag: ColumnOrName) -> tuple[Column, Column]:
    """Return ``debit`` and ``credit`` columns, at most one of which holds the absolute amount.

    Positive amounts post to the side given by the tag, and negative amounts to the opposite side.
    Both columns are null if the amount is zero or the tag is neither ``+`` nor ``-``.
    """
    amount, tag = as_column(amount), as_column(tag)
    return net_to_debit_credit(
        when(tag == DEBIT_TAG, amount).when(tag == CREDIT_TAG, -amount)
    )


def net_to_debit_credit(net: Column) -> tuple[Column, Column]:
    """Return the absolute net amount as ``debit`` if positive or as ``credit`` if negative."""
    return when(net > 0, net).alias("debit"), when(net < 0, -net).alias("credit")


def split_account(description: ColumnOrName) -> tuple[Column, Column]:
    """Split a description on the first ``|`` into ``account`` and ``account_internal_id``.

    If there is no delimiter, the whole string is the internal id. Empty parts become null.
    """
    delimiter_pos = instr(description, "|")
    return (
        substring_text(description, 1, delimiter_pos - 1).alias("account"),
        substring_text(description, delimiter_pos + 1).alias("account_internal_id"),
    )


def journal_id(
    period_end: ColumnOrName, suffix: str, first_month: int = FISCAL_YEAR_FIRST_MONTH
) -> Column:
    """Build an id from the fiscal month, fiscal year and suffix: ``01202599`` for August 2025."""
    fiscal_period = format_date(shift_months(period_end, 1 - first_month), "MMyyyy")
    return concat_text(fiscal_period, lit(suffix))


def journal_memo(period_end: ColumnOrName, label: str) -> Column:
    """The English month, two-digit year and a label: ``Aug 25 UK Payroll``."""
    return concat_text(format_date(period_end, "MMM yy"), lit(f" {label}"))
