"""Operators on spans: rows with inclusive ``valid_from`` and ``valid_to`` bounds.

A timeline is a set of spans that do not overlap within a key. Bounds are dates or 32-bit integers.
No operator explodes spans into days to compare them, and each first reduces its input to one row
per key and boundary. The size of a window partition is therefore bounded by the date range,
regardless of how many source rows the key has.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    equal_null,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import DateType

from crewledger.functions.dates import epoch_month
from crewledger.operators.joins import union_all
from crewledger.operators.ranking import greatest_per_key
from crewledger.operators.sizing import repartition_by_memory
from crewledger.operators.temporal import FROM, TO

# Segment tree levels needed to cover any date and any 32-bit integer.
_DATE_LEVELS, _NUMBER_LEVELS = 22, 32
# Approximate memory per span in a sweep: two sorted boundaries plus the resulting segments.
_SWEEP_ROW_BYTES = 1000


def resolve_overlaps(
    spans: DataFrame, keys: Sequence[str], tie_break: Sequence[str]
) -> DataFrame:
    """Resolve overlaps into a timeline, preferring the latest start, then greatest ``tie_break``.

    A span applies from its start until the next one starts. If it ends earlier while older spans
    are still valid, those resume to fill the gap, newest first. Such gaps are rare, and only keys
    that have one need extra processing. Spans with a null key are dropped.
    """
    for key in keys:
        spans = spans.where(col(key).isNotNull())
    priority, end = [FROM, *tie_break, TO], col(TO)
    priority_window = Window.partitionBy(*keys).orderBy(*priority)
    preceding_window = priority_window.rowsBetween(Window.unboundedPreceding, -1)
    ranked = greatest_per_key(spans, [*keys, FROM, TO], tie_break).withColumns(
        {
            "_before_next": lead(FROM).over(priority_window) - 1,
            "_is_outlasted": end < F.max(TO).over(preceding_window),
        }
    )
    truncated_spans = ranked.withColumn(TO, least(TO, "_before_next")).where(
        col(FROM) <= end
    )

    leaves_gap = col("_is_outlasted") & coalesce(end < col("_before_next"), lit(True))
    key_window = priority_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_gaps = ranked.withColumn("_holed", bool_or(leaves_gap).over(key_window)).where(
        "_holed"
    )
    span = struct(
        *priority, *[name for name in spans.columns if name not in (*keys, *priority)]
    )
    resumed_spans = _showing_again(_build_segment_tree(with_gaps, keys, span), keys)
    return union_all(
        part.select(spans.columns) for part in (truncated_spans, resumed_spans)
    )


def _build_segment_tree(
    ranked: DataFrame, keys: Sequence[str], span: Column
) -> DataFrame:
    """Insert spans into a segment tree whose nodes are aligned blocks of 1, 2, 4, ... days.

    Each span is inserted into the few nodes that together cover it. Where another span may resume,
    the day after the end is added as a query point (``_day``) to every node containing that day.
    Each query point thus matches exactly the spans that cover it, without a self-join. Each start
    is also emitted as a ``_day`` that belongs to no node.
    """
    is_date = ranked.schema[FROM].dataType == DateType()
    start, end = (
        (unix_date(bound) if is_date else col(bound)).cast("long")
        for bound in (FROM, TO)
    )
    levels = _DATE_LEVELS if is_date else _NUMBER_LEVELS
    block_size, role = col("_size"), col("_role")
    low = ceil(start / block_size)
    high = floor((end + 1) / block_size)
    covers_block = low < high
    needs_query_point = col("_is_outlasted") & ~equal_null(TO, "_before_next")
    nodes = array(
        when(needs_query_point, high),
        when(covers_block & (low % 2 != 0), low),
        when(covers_block & (high % 2 != 0), high - 1),
    )
    is_start = block_size.isNull() & (role == 0)
    day = when(is_start, col(FROM)).when(role == 0, col(TO) + 1)
    return (
        ranked.withColumn("_size", explode(expr(_block_sizes_sql(levels))))
        .select("*", posexplode(nodes).alias("_role", "_node"))
        .where(is_start | col("_node").isNotNull())
        .select(*keys, block_size, "_node", day.alias("_day"), span.alias("_span"))
    )


def _block_sizes_sql(levels: int) -> str:
    return f"array(NULL, {', '.join(f'{2**level}L' for level in range(levels))})"


def _showing_again(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the spans that resume on the day after a higher-priority span ends.

    The highest-priority span still valid on that day applies until it ends or another starts.
    """
    day, is_start = col("_day"), col("_is_start")
    node_window = Window.partitionBy(*keys, "_size", "_node")
    lookahead_window = Window.partitionBy(*keys).orderBy(day.desc())
    return (
        entries.withColumn(
            "_best", F.max(when(day.isNull(), col("_span"))).over(node_window)
        )
        .where(day.isNotNull())
        .groupBy(*keys, day)
        .agg(
            F.max("_best").alias("_best"),
            F.max("_span").alias("_ended"),
            bool_or(col("_size").isNull()).alias("_is_start"),
        )
        .withColumn(
            "_before_next", F.min(when(is_start, day)).over(lookahead_window) - 1
        )
        .where(~is_start & (col("_best") < col("_ended")))
        .select(*keys, "_best.*", day, "_before_next")
        .withColumns({FROM: day, TO: least(TO, "_before_next")})
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Callable[[str], Column]] | None = None,
    reach: Column | int = 1,
) -> DataFrame:
    """Merge the spans of each key that overlap or start within ``reach`` of another's end.

    ``aggregates`` maps additional columns to aggregate functions that can be reapplied to partial
    results, such as ``F.sum`` or ``F.min``.
    """
    agg_exprs = [
        agg_fn(name).alias(name)
        for name, agg_fn in {TO: F.max, **(aggregates or {})}.items()
    ]
    start_window = Window.partitionBy(*keys).orderBy(FROM)
    merge_cutoff = (
        F.max(TO).over(start_window.rowsBetween(Window.unboundedPreceding, -1)) + reach
    )
    return (
        spans.groupBy(*keys, FROM)
        .agg(*agg_exprs)
        .withColumn(
            "_opens",
            when(merge_cutoff.isNull() | (col(FROM) > merge_cutoff), col(FROM)),
        )
        .withColumn(FROM, F.max("_opens").over(start_window))
        .groupBy(*keys, FROM)
        .agg(*agg_exprs)
    )


def sum_overlapping_spans(
    spans: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Build a timeline that sums each measure over the spans valid at each point in time.

    The timeline runs from a key's first start to its last end, with zeros in the gaps. Measures
    must be non-null and have an exact numeric type.
    """
    start_event = struct(
        col(FROM), *[value.alias(name) for name, value in measures.items()]
    )
    end_event = struct(
        (col(TO) + 1).alias(FROM),
        *[(-value).alias(name) for name, value in measures.items()],
    )
    deltas = (
        spans.select(*keys, inline(array(start_event, end_event)))
        .groupBy(*keys, FROM)
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    start_window = Window.partitionBy(*keys).orderBy(FROM)
    running_sums = {name: F.sum(name).over(start_window) for name in measures}
    timeline = deltas.withColumns(
        {**running_sums, TO: lead(FROM).over(start_window) - 1}
    )
    return timeline.where(col(TO).isNotNull())


def overlay_timelines(
    base: DataFrame, other: DataFrame, keys: Sequence[str], spans: int = 0
) -> DataFrame:
    """Split the ``base`` timeline at each boundary of ``other`` and add the columns of ``other``.

    The added columns are null on days that ``other`` does not cover. Both timelines are processed
    in one ordered sweep. Pass their approximate combined row count as ``spans`` to bound task size.
    """
    sides = {"_base": base, "_other": other}
    value_columns = {
        side: [name for name in timeline.columns if name not in (*keys, FROM, TO)]
        for side, timeline in sides.items()
    }
    boundaries = union_all(
        timeline.select(
            *keys,
            inline(
                array(
                    struct(col(FROM), struct(TO, *value_columns[side]).alias(side)),
                    struct((col(TO) + 1).alias(FROM), lit(None).alias(side)),
                )
            ),
        )
        for side, timeline in sides.items()
    )
    boundaries = repartition_by_memory(boundaries, keys, spans * _SWEEP_ROW_BYTES)
    start_window = Window.partitionBy(*keys).orderBy(FROM)
    running_window = start_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forward_filled = {
        side: F.last(side, ignorenulls=True).over(running_window) for side in sides
    }
    segments = boundaries.withColumns(
        {**forward_filled, TO: lead(FROM).over(start_window) - 1}
    )

    is_active = {side: col(side)[TO] >= col(FROM) for side in sides}
    columns = [
        when(is_active[side], col(side)[name]).alias(name)
        for side in sides
        for name in value_columns[side]
    ]
    valid_segments = segments.where((col(FROM) <= col(TO)) & is_active["_base"])
    return valid_segments.select(*keys, FROM, TO, *columns)


def as_of_join(
    facts: DataFrame, timeline: DataFrame, keys: Sequence[str], day: str
) -> DataFrame:
    """Add the timeline's values as of each fact's ``day``, or nulls if no span covers it.

    The distinct days are looked up in one sweep and equi-joined back, so the cost per key is the
    sum of its fact and span counts rather than their product.
    """
    distinct_days = facts.select(*keys, col(day).alias(FROM)).dropna().distinct()
    values_by_day = overlay_timelines(
        distinct_days.withColumn(TO, col(FROM)), timeline, keys
    )
    return facts.join(
        values_by_day.drop(TO).withColumnRenamed(FROM, day), [*keys, day], "left"
    )


def to_month_end_spans(spans: DataFrame, first: date, last: date) -> DataFrame:
    """Convert date spans to ``epoch_month`` spans of the month ends that they cover.

    The result is clipped to the months from ``first`` to ``last``, inclusive.
    """
    month_spans = spans.withColumns(
        {
            FROM: greatest(epoch_month(FROM), epoch_month(lit(first))),
            TO: least(epoch_month(col(TO) + 1) - 1, epoch_month(lit(last))),
        }
    )
    return month_spans.where(col(FROM) <= col(TO))


def explode_by_month(
    spans: DataFrame, first: date | None, last: date | None, name: str
) -> DataFrame:
    """Explode each span into one row per month that it overlaps between ``first`` and ``last``.

    Returns no rows if either bound is None. The column ``name`` holds the ``epoch_month``. As an
    extra join key, it restricts each fact to the spans of its own month and distributes a skewed
    key across as many tasks as there are months.
    """
    overlap_start = greatest(FROM, lit(first))
    overlap_end = least(TO, lit(last))
    months = sequence(epoch_month(overlap_start), epoch_month(overlap_end))
    overlapping_spans = spans.where((col(FROM) <= lit(last)) & (col(TO) >= lit(first)))
    return overlapping_spans.withColumn(name, explode(months))


def explode_spans(spans: DataFrame, name: str) -> DataFrame:
    """Explode each span into one row per date or integer, stored in the column ``name``."""
    return spans.withColumn(name, explode(sequence(FROM, TO))).drop(FROM, TO)
