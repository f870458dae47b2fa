"""Manager hierarchy reports. Hierarchies may be arbitrarily deep and may contain cycles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    explode,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from crewledger.functions import ColumnOrName, alias_columns
from crewledger.operators.hierarchy import traverse_hierarchy, subtree_totals
from crewledger.operators.ordered import running_maxima
from crewledger.operators.ranking import greatest_per_key
from crewledger.operators.sizing import has_large_group
from crewledger.operators.temporal import START, as_of_snapshot
from crewledger.plans.staff import (
    highest_fte,
    is_active,
    is_active_employee,
    latest_changes,
)
from crewledger.settings import RUN_DATE
from crewledger.sources.tables import Source, Tables, open_tables

_FTE_TOTAL_TYPE = "decimal(17,4)"


def reporting_chains(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each assignment's management chain to the root, or the cycle the chain enters."""
    assignments = _jobs_with_managers(open_tables(spark, source), run_date)
    return traverse_hierarchy(
        _build_hierarchy_edges(assignments), with_path=True
    ).select(
        *alias_columns(
            assignment_id="node",
            top_assignment_id="reached",
            depth=col("steps").cast("int"),
            chain="path",
            loop_id="loop_id",
            in_loop=col("loop_steps").isNotNull(),
        )
    )


def acting_managers(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Find each active assignment's nearest active ancestor held by a different person."""
    assignments = _jobs_with_managers(
        open_tables(spark, source), run_date, "person_id", is_active().alias("active")
    )
    node_columns = ("node", "person_id", "manager_assignment_id", "active")
    edge_columns = alias_columns(
        reached="manager.node",
        reached_person="manager.person_id",
        steps=lit(1).cast("long"),
        arrived=coalesce("manager.active", lit(True)),
    )
    nearest_active = traverse_hierarchy(
        assignments.select(*node_columns, *edge_columns), inherited=["reached_person"]
    )

    # If the same person holds the nearest active ancestor, use that assignment's acting manager.
    is_different_person = ~equal_null("reached_person", "person_id")
    resolved_managers = traverse_hierarchy(
        nearest_active.where("active").select(
            *node_columns,
            "reached",
            "reached_person",
            "steps",
            is_different_person.alias("arrived")
        ),
        inherited=["reached_person"],
    )
    return resolved_managers.select(
        *alias_columns(
            assignment_id="node",
            manager_assignment_id="manager_assignment_id",
            acting_assignment_id="reached",
            acting_person_id="reached_person",
            steps_up=when(col("reached").isNotNull(), col("steps").cast("int")),
        )
    )


def manager_rollup(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Roll up direct reports, total reports, FTE and subtree depth for each manager assignment.

    Only active employees are counted. An assignment in or below a cycle is counted under every
    member of that cycle except itself.
    """
    is_counted = is_active_employee()
    node_measures = alias_columns(
        own_people=is_counted.cast("long"),
        own_fte=zeroifnull(when(is_counted, highest_fte())).cast(_FTE_TOTAL_TYPE),
    )
    assignments = _jobs_with_managers(
        open_tables(spark, source), run_date, *node_measures
    )
    assignments = traverse_hierarchy(
        _build_hierarchy_edges(
            assignments, "own_people", "own_fte", *alias_columns(parent="manager.node")
        )
    )

    in_cycle = col("loop_steps").isNotNull()
    has_headcount = col("own_people") > 0
    acyclic_columns = alias_columns(
        parent=when(~in_cycle, col("parent")),
        height=when(has_headcount, lit(0).cast("long")),
        people="own_people",
        fte="own_fte",
    )
    subtrees = subtree_totals(
        assignments.select("node", *acyclic_columns), ["people", "fte"]
    )
    subtrees = subtrees.join(assignments, "node")
    totals = subtrees.where(~in_cycle).unionByName(
        _propagate_cycle_totals(subtrees.where(in_cycle))
    )

    direct_reports = assignments.where(has_headcount & (col("parent") != col("node")))
    direct_reports = direct_reports.groupBy(col("parent").alias("node")).count()
    output_columns = alias_columns(
        assignment_id="node",
        direct_reports=zeroifnull("count"),
        total_reports=col("people") - col("own_people"),
        total_fte=(col("fte") - col("own_fte")).cast(_FTE_TOTAL_TYPE),
        levels_below=col("height").cast("int"),
    )
    return (
        totals.join(direct_reports, "node", "left")
        .select(*output_columns)
        .where(col("total_reports") > 0)
    )


def _jobs_with_managers(
    tables: Tables, run_date: date, *columns: ColumnOrName
) -> DataFrame:
    """Return each assignment valid on ``run_date`` as a ``node``, joined to its manager.

    The ``manager`` struct has the same columns, and is null if no manager is valid on that date.
    """
    versions = as_of_snapshot(latest_changes(tables.assignments), run_date)
    latest_versions = greatest_per_key(
        versions, ["assignment_id"], [START, "effective_sequence"]
    )
    assignments = latest_versions.select(
        col("assignment_id").alias("node"), "manager_assignment_id", *columns
    )
    managers = assignments.select(
        col("node").alias("manager_assignment_id"), struct("*").alias("manager")
    )
    return assignments.join(managers, "manager_assignment_id", "left")


def _build_hierarchy_edges(assignments: DataFrame, *columns: ColumnOrName) -> DataFrame:
    is_root = col("manager.node").isNull()
    edge_columns = alias_columns(
        reached=coalesce("manager.node", "node"),
        steps=(~is_root).cast("long"),
        arrived=is_root,
    )
    return assignments.select("node", *edge_columns, *columns)


def _propagate_cycle_totals(members: DataFrame) -> DataFrame:
    """Extend each cycle member's totals to cover the subtrees of all members of its cycle."""
    cycle_index = col("loop_steps")
    cycle_totals = members.groupBy("loop_id").agg(
        F.sum("people").alias("people"),
        F.sum("fte").alias("fte"),
        F.max(cycle_index).alias("lap"),
    )
    # Indices decrease along the cycle. A node `height` levels below index p reaches a lower index q
    # in height + p - q steps; reaching a higher index adds one cycle length. Each member therefore
    # needs max(height + p) over the indices above its own, and separately over those below.
    candidates = members.withColumn("side", explode(lit([-1, 1])))
    candidates = running_maxima(
        candidates.withColumn("order", cycle_index * col("side")),
        ["loop_id", "side"],
        ["order"],
        {"farthest": col("height") + cycle_index},
        split=has_large_group(members, ["loop_id"]),
    )
    directional_maxima = candidates.groupBy(
        "loop_id", (cycle_index + col("side")).alias("loop_steps")
    ).agg(
        F.max(when(col("side") < 0, col("farthest"))).alias("from_above"),
        F.max(when(col("side") > 0, col("farthest"))).alias("from_below"),
    )
    height_via_cycle = (
        greatest("from_above", col("from_below") + col("lap")) - cycle_index
    )
    return (
        members.drop("people", "fte")
        .join(cycle_totals, "loop_id")
        .join(directional_maxima, ["loop_id", "loop_steps"], "left")
        .withColumn("height", greatest("height", height_via_cycle))
        .select(members.columns)
    )
