"""Change detection between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    equal_null,
    struct,
    when,
)

CHANGE_TYPE = "change_type"
ADDED = "added"
CHANGED = "changed"
REMOVED = "removed"
UNCHANGED = "unchanged"


def classify_change(new: Column, old: Column) -> Column:
    """Return the change type from ``old`` to ``new``. A null struct represents a missing row."""
    return (
        when(old.isNull(), ADDED)
        .when(new.isNull(), REMOVED)
        .when(new == old, UNCHANGED)
        .otherwise(CHANGED)
    )


def diff_snapshots(
    current: DataFrame, baseline: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key in either snapshot, with its ``change_type``.

    Keys must be unique and non-null. The columns hold the current values, or the baseline values
    for a removed key. The ``previous`` struct holds the baseline values and is null for an added
    key. Values are compared with deep, null-safe equality, as a hash collision could hide a change.
    """
    value_cols = [name for name in baseline.columns if name not in keys]
    new, old = col("_current"), col("previous")
    joined_df = current.select(*keys, struct(*value_cols).alias("_current")).join(
        baseline.select(*keys, struct(*value_cols).alias("previous")),
        list(keys),
        "full",
    )
    classified_df = joined_df.withColumns(
        {CHANGE_TYPE: classify_change(new, old), "_shown": coalesce(new, old)}
    )
    output_cols = [
        name if name in keys else f"_shown.{name}" for name in baseline.columns
    ]
    return classified_df.select(CHANGE_TYPE, *output_cols, old)


def changes_only(
    current: DataFrame, baseline: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return only the added, changed and removed rows from ``diff_snapshots``."""
    return diff_snapshots(current, baseline, keys).where(col(CHANGE_TYPE) != UNCHANGED)


def changed_columns(columns: Sequence[str]) -> Column:
    """List the columns that differ in a ``diff_snapshots`` row; empty unless it is ``changed``."""
    is_changed = col(CHANGE_TYPE) == CHANGED
    names = [
        when(is_changed & ~equal_null(name, f"previous.{name}"), name)
        for name in columns
    ]
    return array_compact(array(*names))
