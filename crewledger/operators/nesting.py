"""Helpers for building nested documents from flat rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, collect_list, sort_array, struct

from crewledger.functions import ColumnOrName, as_column


def sorted_list(items: ColumnOrName) -> Column:
    """Normalize an array by sorting it ascending, nulls first. A null array becomes empty.

    Documents with normalized arrays can be compared with plain equality.
    """
    return sort_array(coalesce(items, array()))


def nest_children(
    parents: DataFrame,
    children: DataFrame,
    keys: Sequence[str],
    item: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Add the sorted array ``output_col`` with one ``item`` per child, keeping duplicates and nulls."""
    # Wrap each item in a struct because collect_list skips nulls.
    items = collect_list(struct(as_column(item).alias("item")))["item"]
    child_arrays = children.groupBy(*keys).agg(items.alias(output_col))
    return parents.join(child_arrays, list(keys), "left").withColumn(
        output_col, sorted_list(output_col)
    )
