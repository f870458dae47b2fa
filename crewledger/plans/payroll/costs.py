"""Employment cost by organisation. Each amount is counted exactly once."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    desc,
    grouping,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from crewledger.functions.dates import days_between_inclusive, fiscal_year
from crewledger.functions.numbers import CENTS_TYPE, divide_truncated, to_cents, total
from crewledger.operators.temporal import overlap_join, temporal_join
from crewledger.plans import pay
from crewledger.plans.pay import ACTION_ID, PROCESSING_DATE, PAYSLIP_KEY
from crewledger.plans.staff import post_timeline
from crewledger.sources.tables import Source, Tables, open_tables

_ROLLUP_LEVELS = ("fiscal_year", "legal_entity_id", "organization_id", "element_name")


def payroll_cost_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up cost and headcount by fiscal year, employer, department and element.

    Each amount is attributed to the person's post as of the processing date. ``detail_level`` is
    the number of columns a row is grouped by, which distinguishes subtotals from null group keys.
    """
    tables = open_tables(spark, source)
    year = fiscal_year("end_date", tables.site.fiscal_year_first_month).alias(
        "fiscal_year"
    )
    costs = (
        pay.paid_amounts(tables)
        .where(pay.is_employment_cost())
        .groupBy("person_id", PROCESSING_DATE, year, "element_name")
        .agg(total("amount").alias("cost"))
    )
    posts = _build_post_timeline(tables, "legal_entity_id", "organization_id")
    rolled_up_count = sum(grouping(level) for level in _ROLLUP_LEVELS)
    return (
        temporal_join(costs, posts, ["person_id"], PROCESSING_DATE, "left")
        .groupBy(*_ROLLUP_LEVELS, "person_id")
        .agg(total("cost").alias("cost"))
        .rollup(*_ROLLUP_LEVELS)
        .agg(
            (len(_ROLLUP_LEVELS) - rolled_up_count).alias("detail_level"),
            total("cost").alias("cost"),
            count_distinct("person_id").alias("people"),
        )
        .select("detail_level", *_ROLLUP_LEVELS, "cost", "people")
    )


def cost_allocation_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each person's cost for a period across their departments, prorated by day.

    Unassigned days go to a null department. Shares are truncated to cents and the remainder is
    added to the department with the most days, so the allocations sum to the cost.
    """
    tables = open_tables(spark, source)
    costs = (
        pay.action_totals(tables, pay.is_employment_cost())
        .join(pay.completed_actions(tables), ACTION_ID)
        .groupBy(*PAYSLIP_KEY, "start_date", "end_date")
        .agg(to_cents(F.sum("amount")).alias("cost"))
        .withColumn("period_days", days_between_inclusive("start_date", "end_date"))
    )
    overlaps = overlap_join(
        costs,
        _build_post_timeline(tables, "organization_id"),
        ["person_id"],
        "start_date",
        "end_date",
        "left",
    )

    # All days start in the null department; each overlap transfers its days to its own department.
    department = col("organization_id")
    payslip_columns = (*PAYSLIP_KEY, "cost", "period_days")
    day_deltas = array(
        struct(department, col("shared_days").alias("moved")),
        struct(
            lit(None).alias("organization_id"), (-col("shared_days")).alias("moved")
        ),
    )
    initial_days = when(department.isNull(), col("period_days")).otherwise(0)
    shares = (
        overlaps.select(*payslip_columns, inline(day_deltas))
        .groupBy(*payslip_columns, department)
        .agg((initial_days + F.sum("moved")).cast("int").alias("days"))
        .where(col("days") > 0)
        .withColumn(
            "share",
            divide_truncated(col("cost") * col("days"), "period_days", CENTS_TYPE),
        )
    )

    payslip_window = Window.partitionBy(*PAYSLIP_KEY)
    rank = row_number().over(
        payslip_window.orderBy(desc("days"), department.asc_nulls_last())
    )
    remainder = when(
        rank == 1, col("cost") - F.sum("share").over(payslip_window)
    ).otherwise(0)
    allocated = to_cents(col("share") + remainder)
    return shares.select(*PAYSLIP_KEY, department, "days", allocated.alias("allocated"))


def _build_post_timeline(tables: Tables, *columns: str) -> DataFrame:
    return post_timeline(
        pay.prune_expired_history(tables, tables.assignments), *columns
    )
