"""Filters and joins on effective-dated rows.

A row is valid from its start date to its end date, inclusive. A row with a null bound, or an end
before its start, is never valid. Every join has an equality key to avoid nested loop joins.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, datediff, greatest, least, lit, when

from crewledger.functions import ColumnOrName, as_column
from crewledger.operators.ranking import greatest_per_key

START = "effective_start_date"
END = "effective_end_date"
FROM, TO = "valid_from", "valid_to"


def is_valid_on(
    as_of: date | ColumnOrName, start: ColumnOrName = START, end: ColumnOrName = END
) -> Column:
    """Check whether a row is valid on ``as_of``, which is a literal date or a date column."""
    as_of = lit(as_of) if isinstance(as_of, date) else as_column(as_of)
    return as_of.between(as_column(start), as_column(end))


def as_of_snapshot(
    df: DataFrame, as_of: date, start: str = START, end: str = END
) -> DataFrame:
    """Return the rows that are valid on ``as_of``."""
    return df.where(is_valid_on(as_of, start, end))


def filter_unexpired(df: DataFrame, as_of: date | Column, end: str = END) -> DataFrame:
    """Return the rows that end on or after ``as_of``, including future-dated rows."""
    return df.where(col(end) >= lit(as_of))


def to_spans(
    df: DataFrame, *columns: ColumnOrName, start: str = START, end: str = END
) -> DataFrame:
    """Select ``columns`` with ``valid_from`` and ``valid_to``, dropping rows that are never valid.

    This is the history format expected by the temporal joins and the timeline operators.
    """
    valid_df = df.where(col(start) <= col(end))
    return valid_df.select(*columns, col(start).alias(FROM), col(end).alias(TO))


def to_counted_spans(df: DataFrame, *columns: str) -> DataFrame:
    """Apply ``to_spans`` and deduplicate the result, with each span's row count in ``copies``.

    Duplicates are combined before the shuffle, so a repeated row is joined only once.
    """
    return (
        to_spans(df, *columns)
        .groupBy(*columns, FROM, TO)
        .agg(count("*").alias("copies"))
    )


def temporal_join(
    facts: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    date_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join each fact to every span with the same key that is valid on the fact's ``date_col``."""
    return _join_with_condition(
        facts, spans, keys, is_valid_on(date_col, FROM, TO), how
    ).drop(FROM, TO)


def period_endpoint_join(
    periods: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join each period to every span valid on its start or end date, once if valid on both.

    Unlike an overlap join, a span strictly inside the period does not match.
    """
    covers_endpoint = is_valid_on(start_col, FROM, TO) | is_valid_on(end_col, FROM, TO)
    return _join_with_condition(periods, spans, keys, covers_endpoint, "inner").drop(
        FROM, TO
    )


def overlap_join(
    periods: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join each period to every overlapping span, with the overlap length in ``shared_days``.

    In a left join, ``shared_days`` is 0 for unmatched periods.
    """
    overlap_start = greatest(start_col, FROM)
    overlap_end = least(end_col, TO)
    joined = _join_with_condition(
        periods, spans, keys, overlap_start <= overlap_end, how
    )
    overlap_days = when(col(FROM).isNull(), 0).otherwise(
        datediff(overlap_end, overlap_start) + 1
    )
    return joined.withColumn("shared_days", overlap_days).drop(FROM, TO)


def latest_valid_join(
    facts: DataFrame,
    fact_keys: Sequence[str],
    spans: DataFrame,
    keys: Sequence[str],
    date_col: str,
    how: str = "inner",
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Join each fact to the latest-starting span that is valid on its ``date_col``.

    ``fact_keys`` uniquely identify a fact. Ties on start date go to the greatest ``tie_break``.
    """
    candidates = _join_with_condition(
        facts, spans, keys, is_valid_on(date_col, FROM, TO), how
    )
    return greatest_per_key(candidates, fact_keys, [FROM, *tie_break]).drop(
        FROM, TO, *tie_break
    )


def _join_with_condition(
    left: DataFrame, right: DataFrame, keys: Sequence[str], condition: Column, how: str
) -> DataFrame:
    aliases = {key: f"_span_{key}" for key in keys}
    key_conditions = [col(key) == col(alias) for key, alias in aliases.items()]
    joined = left.join(
        right.withColumnsRenamed(aliases), [*key_conditions, condition], how
    )
    return joined.drop(*aliases.values())
