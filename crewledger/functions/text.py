"""String functions for feeds that treat empty strings and nulls as equivalent."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    replace,
    substr,
    substring,
    transform,
    trim,
    upper,
)

from crewledger.functions import ColumnOrName

_WORD_OR_SEPARATOR = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def concat_text(*parts: ColumnOrName) -> Column:
    """Concatenate the parts, skipping nulls. Return null if the result is empty."""
    return empty_to_null(concat_ws("", *parts))


def replace_text(text: ColumnOrName, old: str, new: str = "") -> Column:
    """Replace every literal occurrence of ``old`` with ``new``, or remove it by default."""
    return replace(text, lit(old), lit(new))


def substring_text(
    text: ColumnOrName, position: Column | int, length: Column | int | None = None
) -> Column:
    """Return the substring starting at a 1-based position, or null if it is empty."""
    return empty_to_null(
        substr(text, lit(position), None if length is None else lit(length))
    )


def fold_text(text: ColumnOrName) -> Column:
    """Trim and lowercase user-entered text to normalise it for comparison."""
    return lower(trim(text))


def title_case(text: ColumnOrName) -> Column:
    """Capitalise each alphanumeric sequence.

    Spark's ``initcap`` only treats spaces as word boundaries, so it would return ``Fixed-term``.
    """
    tokens = regexp_extract_all(text, lit(_WORD_OR_SEPARATOR), 0)
    return array_join(transform(tokens, _capitalise), "")


def _capitalise(word: Column) -> Column:
    return concat(upper(substring(word, 1, 1)), lower(substr(word, lit(2))))
