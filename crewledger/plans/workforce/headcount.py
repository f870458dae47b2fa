"""Headcount time series.

Person-level rows are never exploded by day or month. Spans are first aggregated into one timeline
per org unit, and only that timeline is exploded into calendar periods.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from crewledger.functions import alias_columns
from crewledger.functions.dates import epoch_month, epoch_month_end
from crewledger.operators.temporal import (
    END,
    FROM,
    START,
    TO,
    to_spans,
    filter_unexpired,
)
from crewledger.operators.timelines import (
    explode_spans,
    merge_spans,
    to_month_end_spans,
    sum_overlapping_spans,
)
from crewledger.plans.staff import (
    highest_fte,
    is_active,
    is_active_employee,
    latest_changes,
    post_timeline,
    with_unit_names,
)
from crewledger.plans.workforce.history import posts_with_salaries
from crewledger.settings import MOVEMENT_HISTORY_START, RUN_DATE, STAFF_HISTORY_START
from crewledger.sources.tables import Source, open_tables

_POST_COLUMNS = ("assignment_type", "assignment_status_type", "organization_id")
_BRIDGE_COLUMNS = ("opening", "joiners", "moved_in", "moved_out", "leavers", "closing")


def monthly_headcount(
    spark: SparkSession,
    source: Source,
    first_month: date = STAFF_HISTORY_START,
    last_month: date = RUN_DATE,
) -> DataFrame:
    """Compute active employee headcount, FTE and total salary per department at each month end."""
    tables = open_tables(spark, source)
    timeline = posts_with_salaries(
        tables, *_POST_COLUMNS, highest_fte().alias("fte"), since=first_month
    )
    measures = {
        "headcount": lit(1),
        "fte": zeroifnull("fte"),
        "salary_bill": zeroifnull("salary_amount"),
        "without_salary": col("salary_amount").isNull().cast("int"),
    }
    active_spans = to_month_end_spans(
        timeline.where(is_active_employee()), first_month, last_month
    )
    department_totals = sum_overlapping_spans(
        active_spans, ["organization_id"], measures
    ).where(col("headcount") > 0)
    monthly_totals = explode_spans(department_totals, "month").withColumn(
        "month_end", epoch_month_end("month")
    )
    id_columns = {"department_name": "organization_id"}
    monthly_totals = with_unit_names(
        monthly_totals,
        tables.org_units,
        "month_end",
        tables.site.language,
        **id_columns,
    )
    return monthly_totals.select(
        "month_end",
        "organization_id",
        "department_name",
        "headcount",
        col("fte").cast("decimal(17,4)"),
        col("salary_bill").cast("decimal(24,2)"),
        "without_salary",
    )


def daily_headcount(
    spark: SparkSession,
    source: Source,
    first_day: date = STAFF_HISTORY_START,
    last_day: date = RUN_DATE,
) -> DataFrame:
    """Count distinct active employees and contingent workers per location and day."""
    versions = latest_changes(open_tables(spark, source).assignments).where(
        is_active()
        & col("assignment_type").isin("E", "C")
        & col("location_id").isNotNull()
    )
    range_start = lit(first_day)
    range_end = lit(last_day)
    clipped = versions.withColumns(
        {START: greatest(START, range_start), END: least(END, range_end)}
    )
    person_spans = merge_spans(
        to_spans(clipped, "location_id", "person_id"), ["location_id", "person_id"]
    )
    # Add a full-range placeholder span per location so that zero-headcount days are included.
    placeholder_spans = versions.select(
        "location_id", range_start.alias(FROM), range_end.alias(TO)
    ).distinct()
    headcount_spans = sum_overlapping_spans(
        person_spans.unionByName(placeholder_spans, allowMissingColumns=True),
        ["location_id"],
        {"headcount": col("person_id").isNotNull().cast("int")},
    )
    previous_headcount = lag("headcount").over(
        Window.partitionBy("location_id").orderBy("calendar_day")
    )
    return explode_spans(headcount_spans, "calendar_day").select(
        "location_id",
        "calendar_day",
        "headcount",
        (col("headcount") - previous_headcount).alias("net_change"),
    )


def workforce_movements(
    spark: SparkSession,
    source: Source,
    first_month: date = MOVEMENT_HISTORY_START,
    last_month: date = RUN_DATE,
) -> DataFrame:
    """Build the monthly opening-to-closing headcount bridge for each department.

    ``turnover_12m`` is the annualised turnover rate over the current and previous eleven months.
    """
    previous_month_end = first_month.replace(day=1) - timedelta(1)
    assignments = filter_unexpired(
        open_tables(spark, source).assignments, previous_month_end
    )
    posts = post_timeline(assignments, *_POST_COLUMNS).where(is_active_employee())
    person_spans = merge_spans(
        to_month_end_spans(posts, previous_month_end, last_month),
        ["person_id", "organization_id"],
    )

    start, end = col(FROM), col(TO)
    person_window = Window.partitionBy("person_id").orderBy(FROM)
    movement_types = {
        "way_in": when(lag(TO).over(person_window) == start - 1, "moved_in").otherwise(
            "joiners"
        ),
        "way_out": when(
            lead(FROM).over(person_window) == end + 1, "moved_out"
        ).otherwise("leavers"),
    }

    def build_contribution(
        metric: Column, span_start: Column, span_end: Column
    ) -> Column:
        return struct(*alias_columns(figure=metric, **{FROM: span_start, TO: span_end}))

    contributions = array(
        build_contribution(col("way_in"), start, start),
        build_contribution(lit("closing"), start, end),
        build_contribution(lit("opening"), start + 1, end + 1),
        build_contribution(col("way_out"), end + 1, end + 1),
    )
    bridge = sum_overlapping_spans(
        person_spans.withColumns(movement_types).select(
            "organization_id", inline(contributions)
        ),
        ["organization_id"],
        {name: (col("figure") == name).cast("int") for name in _BRIDGE_COLUMNS},
    )
    monthly_totals = explode_spans(
        bridge.where(greatest("opening", "closing") > 0), "month"
    ).where(
        col("month").between(
            epoch_month(lit(first_month)), epoch_month(lit(last_month))
        )
    )
    rolling_window = (
        Window.partitionBy("organization_id").orderBy("month").rangeBetween(-11, 0)
    )
    turnover = try_divide(
        F.sum("leavers").over(rolling_window) * 12,
        F.sum("opening").over(rolling_window),
    )
    return monthly_totals.select(
        epoch_month_end("month").alias("month_end"),
        "organization_id",
        *_BRIDGE_COLUMNS,
        turnover.alias("turnover_12m"),
    )
