"""Partition documents into shards of equal byte size and similar metadata, using a k-d tree.

Each leaf is a shard. All nodes of a level are split together, each at the byte-weighted median of
its widest dimension, relative to the whole corpus. The median is exact and is computed from running
totals over range partitions, so no single process has to hold an entire node.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count,
    crc32,
    length,
    lit,
    monotonically_increasing_id,
    nanvl,
    shiftright,
    struct,
    when,
)

from crewledger.functions import ColumnOrName, as_column
from crewledger.llm.slices import to_utf8_bytes
from crewledger.operators.joins import null_safe_join
from crewledger.operators.ordered import running_totals
from crewledger.operators.sizing import MAX_BROADCAST_ROWS, MAX_ROWS_PER_GROUP
from crewledger.operators.skew import salted_join, with_group_aggregates
from crewledger.storage.paths import Location
from crewledger.storage.workspace import materialize


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[ColumnOrName],
    target_bytes: int | None = None,
    shards: int | None = None,
    group_tolerance: float = 0.04,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` in the shard.

    Splitting stops when each leaf holds about ``target_bytes``, or ``1 / shards`` of all bytes. A
    node with an odd number of leaves is split proportionally. Size is the text's UTF-8 byte length
    plus 1, so null and empty texts have size 1. Slots are consecutive from 0, in id order.

    ``dimensions`` must be numeric; null and NaN sort first. Rows with identical text and metadata
    stay together unless they exceed ``group_tolerance`` of a shard, in which case ids break the
    tie. Duplicate rows and rows with null ids each get their own slot. Documents are never split,
    so one larger than a shard can leave other shards empty. Empty input returns an empty result.
    """
    if (target_bytes is None) == (shards is None) or (target_bytes or shards or 0) < 1:
        raise ValueError(
            "give either a positive target_bytes or a positive number of shards"
        )
    if not dimensions:
        raise ValueError("a k-d tree needs at least one dimension")
    coordinates = [
        nanvl(as_column(dim).cast("double"), lit(None)) for dim in dimensions
    ]
    axes = [f"axis_{index}" for index in range(len(coordinates))]
    points = materialize(
        documents.select(
            *_document_key_columns(),
            monotonically_increasing_id().alias("row"),
            *[coordinate.alias(axis) for coordinate, axis in zip(coordinates, axes)],
        )
    )
    total_bytes, *spans = points.select(F.sum("size"), *map(_span, axes)).first()
    shards = shards or max(1, math.ceil((total_bytes or 0) / target_bytes))

    nodes = _with_atomic_units(
        points, axes, group_tolerance * (total_bytes or 0) / shards
    ).withColumns({"shard": lit(0), "leaves": lit(shards)})
    nodes = materialize(nodes)
    for level in range((shards - 1).bit_length()):
        nodes = _split_nodes(nodes, dict(zip(axes, spans)), n_nodes=2**level)
    assignment = nodes.select("doc_id", "size", "text_crc32", "shard", "row")
    sort_keys = ["doc_id", "size", "text_crc32", "row"]
    numbered = running_totals(assignment, ["shard"], sort_keys, {"slot": lit(1)})
    return numbered.withColumn("slot", col("slot") - 1).drop("row")


def write_shards(documents: DataFrame, assignment: DataFrame, folder: Location) -> None:
    """Write rows as ``document`` structs to a new folder, partitioned by shard and sorted by slot.

    Rows with the same id and text are all written to their first assigned shard and slot.
    """
    join_keys = ["doc_id", "size", "text_crc32"]
    first_slots = assignment.groupBy(join_keys).agg(
        F.min(struct("shard", "slot")).alias("place")
    )
    keyed_documents = documents.select(
        *_document_key_columns(), struct("*").alias("document")
    )
    assigned = null_safe_join(keyed_documents, first_slots, join_keys).select(
        "place.*", "document"
    )
    sorted_df = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(str(folder))


def _document_key_columns() -> list[Column]:
    text_bytes = to_utf8_bytes("text")
    size = length(text_bytes).cast("long") + 1
    return [col("doc_id"), size.alias("size"), crc32(text_bytes).alias("text_crc32")]


def _span(axis: str) -> Column:
    return F.max(axis) - F.min(axis)


def _with_atomic_units(
    points: DataFrame, axes: Sequence[str], max_bytes: float
) -> DataFrame:
    """Add the size of each row's indivisible unit (``unit_size``) and a tiebreaker (``tie``)."""
    aggregates = {"group_bytes": F.sum("size"), "group_rows": count("*")}
    grouped = with_group_aggregates(
        points, ["size", "text_crc32", *axes], aggregates, ["row"]
    )
    is_oversized = (col("group_bytes") > max_bytes) | (
        col("group_rows") > MAX_ROWS_PER_GROUP
    )
    unit_columns = {
        "unit_size": when(is_oversized, col("size")).otherwise(col("group_bytes")),
        "tie": when(is_oversized, struct("doc_id", "row")),
    }
    return grouped.withColumns(unit_columns).drop(*aggregates)


def _split_nodes(
    nodes: DataFrame, spans: dict[str, float | None], n_nodes: int
) -> DataFrame:
    """Split one tree level. A node is keyed by its first ``shard`` and covers ``leaves`` shards."""
    widths = [
        struct(
            (_span(axis) / (span or 1.0)).alias("width"), lit(-index).alias("priority")
        )
        for index, (axis, span) in enumerate(spans.items())
    ]
    node_stats = nodes.groupBy("shard").agg(
        F.sum("size").alias("node_bytes"),
        (-array_max(array(widths))["priority"]).alias("axis"),
    )
    if n_nodes <= MAX_BROADCAST_ROWS:
        with_stats = nodes.join(broadcast(node_stats), "shard")
    else:
        with_stats = salted_join(nodes, node_stats, ["shard"], ["row"])
    with_coordinate = with_stats.withColumn("along", array(*spans)[col("axis")])
    sort_keys = ["along", "text_crc32", "size", *spans, "tie"]
    with_totals = running_totals(
        with_coordinate, ["shard"], sort_keys, {"through": "size"}
    )

    leaves = col("leaves")
    left_leaves = shiftright(leaves, 1)
    unit_midpoint = col("through") - col("unit_size") / 2
    in_right_child = unit_midpoint > col("node_bytes") * (left_leaves / leaves)
    child_columns = {
        "shard": col("shard") + when(in_right_child, left_leaves).otherwise(0),
        "leaves": when(in_right_child, leaves - left_leaves).otherwise(left_leaves),
    }
    return with_totals.withColumns(child_columns).select(nodes.columns)
