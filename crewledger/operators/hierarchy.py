"""Operators for hierarchies of any depth, with at most one parent per node. Cycles are allowed.

Both operators use pointer doubling, so a chain of a million nodes takes about twenty iterations,
and neither builds the transitive closure. Each iteration is materialized to shared storage.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    least,
    lit,
    struct,
    when,
)

from crewledger.operators.joins import union_all
from crewledger.storage.workspace import IterationCheckpointer, materialize


def traverse_hierarchy(
    edges: DataFrame, inherited: Sequence[str] = (), with_path: bool = False
) -> DataFrame:
    """Follow edges from every node until the path terminates or enters a cycle.

    ``edges`` has one row per ``node``, with its target in ``reached``, the distance in ``steps``,
    and whether the path terminates there in ``arrived``. If not, ``reached`` must have a row too.

    For a path that terminates, the result has the final ``reached``, the total ``steps``, the
    ``inherited`` columns of the last edge and, if requested, the ``path`` of visited nodes.
    Otherwise these are null and ``loop_id`` is the smallest node in the cycle. ``loop_steps`` is
    set only for cycle members: the distance to ``loop_id``, or the full cycle length for that node
    itself. All other columns are preserved.
    """
    arrived = col("arrived")
    initial_columns = {
        "_lowest": struct(col("reached").alias("node"), "steps"),
        "loop_id": lit(None).cast(edges.schema["node"].dataType),
    }
    if with_path:
        initial_columns["path"] = when(col("steps") > 0, array("reached")).otherwise(
            array()
        )
    paths = materialize(edges.withColumns(initial_columns))
    completed = []
    while True:
        completed.append(paths.where(arrived))
        active_paths = paths.where(~arrived)
        unresolved_count, completed_count = paths.select(
            count_if(~arrived & col("loop_id").isNull()), count_if(arrived)
        ).first()
        if not unresolved_count:
            break
        if with_path and not completed_count:
            # If no path completed in this iteration, only cycles remain, so stop growing the arrays.
            active_paths = active_paths.withColumn(
                "path", when(lit(False), col("path"))
            )
        paths = materialize(
            _extend_paths(
                active_paths, union_all([active_paths, *completed]), inherited
            )
        )
    cyclic_paths = _mark_cycle_members(active_paths).drop(
        "reached", "steps", "path", *inherited
    )
    return union_all([*completed, cyclic_paths]).drop("arrived", "_lowest")


def _extend_paths(
    active_paths: DataFrame, all_paths: DataFrame, inherited: Sequence[str]
) -> DataFrame:
    """Extend each active path with the path that starts at its ``reached`` node."""
    next_path = col("_onward")
    joined = active_paths.join(
        all_paths.select(col("node").alias("reached"), struct("*").alias("_onward")),
        "reached",
    )
    next_lowest = struct(
        next_path["_lowest"]["node"].alias("node"),
        (col("steps") + next_path["_lowest"]["steps"]).alias("steps"),
    )
    # If both halves have the same smallest node, it was visited twice and must be in a cycle.
    cycle_node = when(col("_lowest.node") == next_lowest["node"], col("_lowest.node"))
    updates = {
        **{name: next_path[name] for name in ("reached", "arrived", *inherited)},
        "steps": col("steps") + next_path["steps"],
        "_lowest": least("_lowest", next_lowest),
        "loop_id": coalesce(
            "loop_id", next_path["loop_id"], when(~next_path["arrived"], cycle_node)
        ),
    }
    if "path" in active_paths.columns:
        updates["path"] = concat("path", next_path["path"])
    return joined.withColumns(updates).select(active_paths.columns)


def _mark_cycle_members(paths: DataFrame) -> DataFrame:
    """Set ``loop_steps`` for the nodes that are part of a cycle.

    All paths have followed the same number of edges and entered their cycle, so ``reached`` covers
    every cycle member.
    """
    members = paths.select(
        col("reached").alias("node"), lit(True).alias("_member")
    ).distinct()
    loop_steps = when(col("_member"), col("_lowest.steps"))
    return (
        paths.join(members, "node", "left")
        .withColumn("loop_steps", loop_steps)
        .drop("_member")
    )


def subtree_totals(forest: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` over each ``node`` and its descendants, following ``parent`` edges.

    The edges must be acyclic. On input, ``height`` is 0 for nodes that count toward heights and
    null for others. On output, it is the distance to the deepest such node in the subtree.
    """
    checkpointer = IterationCheckpointer()
    ancestor = col("parent").alias("_far")
    totals = checkpointer.store(forest.select("node", ancestor, "height", *measures))
    distance = 1
    # Invariant: each node holds the totals of all nodes fewer than `distance` levels below it, and
    # _far is its ancestor exactly `distance` levels up.
    while not (with_ancestor := totals.where(col("_far").isNotNull())).isEmpty():
        contributions = with_ancestor.select(
            col("_far").alias("node"),
            (col("height") + distance).alias("height"),
            *measures,
        )
        next_ancestors = (
            with_ancestor.select("node", col("_far").alias("_halfway"))
            .join(
                with_ancestor.select(col("node").alias("_halfway"), "_far"), "_halfway"
            )
            .drop("_halfway")
        )
        totals = checkpointer.store(
            union_all([totals.drop("_far"), contributions, next_ancestors])
            .groupBy("node")
            .agg(
                *[F.max(name).alias(name) for name in ("_far", "height")],
                *[
                    F.sum(name).cast(forest.schema[name].dataType).alias(name)
                    for name in measures
                ],
            )
        )
        distance *= 2
    return totals.drop("_far")
