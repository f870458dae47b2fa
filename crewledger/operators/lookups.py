"""Helpers for the generic lookup table and multilingual rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def in_language(language: str, match_source: bool = False) -> Column:
    """Check whether a row is in ``language``. ``match_source`` also excludes untranslated copies."""
    matches = col("language") == language
    return matches & (col("source_lang") == language) if match_source else matches


def lookup_rows(lookups: DataFrame, lookup_type: str) -> DataFrame:
    """Return the rows of one lookup type in all languages, including disabled rows."""
    return lookups.where(col("lookup_type") == lookup_type)


def is_enabled() -> Column:
    """Check whether a lookup row is enabled."""
    return col("enabled_flag") == "Y"


def decoded(
    code_col: str, lookups: DataFrame, lookup_type: str, language: str | None
) -> Column:
    """Look up the enabled ``meaning`` for the code in ``code_col``, or null if there is none.

    Multiple matches, which ``language=None`` can cause, fail the query rather than duplicate rows.
    """
    meanings = lookup_rows(lookups, lookup_type).where(is_enabled())
    if language is not None:
        meanings = meanings.where(in_language(language))
    return (
        meanings.where(col("lookup_code") == col(code_col).outer())
        .select("meaning")
        .scalar()
    )
