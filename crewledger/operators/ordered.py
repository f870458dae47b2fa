"""Running aggregates, lagged values and exact medians for groups of any size.

A window processes a whole group in one task. These operators instead range-partition the rows into
slices of roughly equal size, apply the window within each slice, and carry one summary row from
each slice to the next. Callers that have verified their groups are small can pass ``split=False``.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    max_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from crewledger.functions import ColumnOrName
from crewledger.operators.joins import null_safe_join
from crewledger.operators.skew import with_group_aggregates
from crewledger.storage.workspace import materialize

_SLICE_COLUMN = "_slice"


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    totals: Mapping[str, ColumnOrName],
    split: bool = True,
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each entry in ``totals``.

    Values must not be null. Rows that tie on ``order_by`` are included in each other's totals.
    """

    def add_offset(slice_total: Column, offset: Column) -> Column:
        return slice_total + zeroifnull(offset)

    return _running_aggregate(df, keys, order_by, totals, split, F.sum, add_offset)


def running_maxima(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    maxima: Mapping[str, ColumnOrName],
    split: bool = True,
) -> DataFrame:
    """Add a cumulative maximum, including the current row, for each entry in ``maxima``."""
    return _running_aggregate(df, keys, order_by, maxima, split, F.max, greatest)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    split: bool = True,
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's ``columns``, or null for a key's first row.

    ``order_by`` must be unique within a key.
    """
    values = struct(*columns)
    if not split:
        group_window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumn("previous", lag(values).over(group_window))
    sliced = _range_partition(df, keys, order_by)
    last_rows = sliced.groupBy(*keys, _SLICE_COLUMN).agg(
        max_by(values, struct(*order_by)).alias("_last")
    )
    carryover = lag("_last").over(Window.partitionBy(*keys).orderBy(_SLICE_COLUMN))
    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order_by)
    return (
        _join_slice_summaries(sliced, keys, last_rows, {"_last": carryover})
        .withColumn("previous", coalesce(lag(values).over(slice_window), "_last"))
        .drop(_SLICE_COLUMN, "_last")
    )


def value_positions(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the cumulative frequency of each key's values in ascending order.

    ``counts`` has one row per key and value, with its frequency in ``count``. The added
    ``last_position`` is the number of occurrences of this and all smaller values.
    """
    return running_totals(counts, keys, [value_col], {"last_position": "count"})


def exact_medians(
    positions: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each key's ``size`` and ``median``, averaging the middle two values for even sizes.

    ``positions`` is the output of ``value_positions``. Spark's built-in ``median`` would hold all
    of a key's values in the memory of one task.
    """
    with_size = with_group_aggregates(
        positions, keys, {"size": F.sum("count")}, [value_col]
    )
    upper = col("last_position")
    lower = col("last_position") - col("count")
    contains_midpoint = col("size").between(lower * 2, upper * 2)
    middle_values = with_size.where(contains_midpoint)
    return middle_values.groupBy(*keys, "size").agg(avg(value_col).alias("median"))


def _running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    values: Mapping[str, ColumnOrName],
    split: bool,
    aggregate: Callable[[ColumnOrName], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    if not split:
        group_window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            {name: aggregate(values[name]).over(group_window) for name in values}
        )
    sliced = _range_partition(df, keys, order_by)
    summary_names = {name: f"_earlier_{name}" for name in values}
    slice_aggregates = sliced.groupBy(*keys, _SLICE_COLUMN).agg(
        *[aggregate(values[name]).alias(summary_names[name]) for name in values]
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = {
        name: aggregate(name).over(preceding_window) for name in summary_names.values()
    }
    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order_by)
    results = {
        name: combine(
            aggregate(values[name]).over(slice_window), col(summary_names[name])
        )
        for name in values
    }
    joined = _join_slice_summaries(sliced, keys, slice_aggregates, carryover)
    return joined.withColumns(results).drop(_SLICE_COLUMN, *carryover)


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    # Range bounds are sampled, so materialize the slices to keep them stable across reads.
    partitioned = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned.withColumn(_SLICE_COLUMN, spark_partition_id()))


def _join_slice_summaries(
    sliced: DataFrame,
    keys: Sequence[str],
    slice_aggregates: DataFrame,
    carryover: Mapping[str, Column],
) -> DataFrame:
    summaries = slice_aggregates.withColumns(dict(carryover)).dropna(
        how="all", subset=list(carryover)
    )
    # At most one row per slice is broadcast, as only its first key can continue from an earlier slice.
    return null_safe_join(sliced, broadcast(summaries), [*keys, _SLICE_COLUMN], "left")
