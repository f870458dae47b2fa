"""Functions that map codes to the labels expected by downstream systems."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from crewledger.functions import ColumnOrName, as_column
from crewledger.functions.text import replace_text, title_case


def case_label(
    code: ColumnOrName, labels: Mapping[str, str], default: str | None = None
) -> Column:
    """Map a code to its label, or to ``default`` if it is unmapped. Nulls are preserved."""
    code = as_column(code)
    case_expr = when(code.isNull(), None)
    for value, label in labels.items():
        case_expr = case_expr.when(code == value, label)
    return case_expr.otherwise(default)


def count_leading_true(conditions: Sequence[Column]) -> Column:
    """Count the true conditions before the first false or null one."""
    count = lit(0)
    for condition in reversed(conditions):
        count = when(condition, count + 1).otherwise(0)
    return count


def flag_label(flag: ColumnOrName) -> Column:
    """Map Y to ``TRUE``, N to ``FALSE`` and anything else to null."""
    return case_label(flag, {"Y": "TRUE", "N": "FALSE"})


def humanize_code(code: ColumnOrName) -> Column:
    """Convert a code to a readable label, e.g. ``PART_TIME`` to ``Part Time``."""
    return title_case(replace_text(code, "_", " "))
