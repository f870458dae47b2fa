"""Assignment and salary history for each person."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    equal_null,
    greatest,
    inline,
    lag,
    lit,
    struct,
    to_date,
    when,
)

from crewledger.functions import ColumnOrName, alias_columns
from crewledger.functions.dates import epoch_month_end
from crewledger.operators.ordered import with_previous
from crewledger.operators.sizing import has_large_group
from crewledger.operators.skew import salted_join
from crewledger.operators.temporal import FROM, START, TO, filter_unexpired
from crewledger.operators.timelines import (
    as_of_join,
    explode_spans,
    merge_spans,
    to_month_end_spans,
    overlay_timelines,
)
from crewledger.plans.staff import (
    VERSION_KEY,
    highest_fte,
    latest_changes,
    positive_salaries,
    post_timeline,
    salary_timeline,
)
from crewledger.settings import PAYROLL_HISTORY_START, RUN_DATE
from crewledger.sources.tables import Source, Tables, open_tables

AUDITED_FIELDS = (
    "assignment_status_type",
    "organization_id",
    "position_id",
    "location_id",
    "manager_assignment_id",
    "full_part_time",
    "normal_hours",
    "ass_attribute1",
)


def posts_with_salaries(
    tables: Tables, *columns: ColumnOrName, since: date | None = None
) -> DataFrame:
    """Build each person's post timeline with ``salary_amount``, accurate from ``since`` onwards."""
    assignments = tables.assignments
    salaries = positive_salaries(tables.salaries)
    if since is not None:
        assignments = filter_unexpired(assignments, since)
        salaries = filter_unexpired(salaries, since, "date_to")
    posts = post_timeline(assignments, *columns)
    estimated_span_count = assignments.count() + salaries.count()
    return overlay_timelines(
        posts, salary_timeline(salaries), ["person_id"], estimated_span_count
    )


def current_and_future(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return current and future-dated assignment versions.

    ``new_starter`` flags people whose first assignment starts after ``run_date``.
    """
    versions = latest_changes(open_tables(spark, source).assignments)
    columns = (*VERSION_KEY, "person_id", "assignment_type", "assignment_status_type")
    starter_flags = versions.groupBy("person_id").agg(
        (F.min(START) > run_date).alias("new_starter")
    )
    timing_columns = alias_columns(
        timing=when(col(START) <= run_date, "current").otherwise("future"),
        days_until=greatest(datediff(START, lit(run_date)), lit(0)),
    )
    unexpired = filter_unexpired(versions, run_date).select(*columns).distinct()
    flagged_versions = salted_join(unexpired, starter_flags, ["person_id"], VERSION_KEY)
    return flagged_versions.select(*columns, *timing_columns, "new_starter")


def job_salary_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Merge each person's adjacent spans with the same assignment, org units, status and salary."""
    assignment_columns = ("assignment_status_type", "organization_id", "position_id")
    tracked_columns = ("assignment_id", *assignment_columns, "salary_amount")
    spans = posts_with_salaries(open_tables(spark, source), *assignment_columns)
    return merge_spans(spans, ["person_id", *tracked_columns]).select(
        "person_id", FROM, TO, *tracked_columns
    )


def month_end_snapshots(
    spark: SparkSession,
    source: Source,
    first_month: date = PAYROLL_HISTORY_START,
    last_month: date = RUN_DATE,
) -> DataFrame:
    """Return each person's post, FTE and salary as of each month end."""
    assignment_columns = (
        "assignment_type",
        "assignment_status_type",
        "organization_id",
        "position_id",
        "location_id",
    )
    timeline = posts_with_salaries(
        open_tables(spark, source),
        *assignment_columns,
        highest_fte().alias("fte"),
        since=first_month
    )
    snapshots = explode_spans(
        to_month_end_spans(timeline, first_month, last_month), "month"
    )
    month_end = epoch_month_end("month").alias("month_end")
    return snapshots.select(
        month_end,
        "person_id",
        "assignment_id",
        *assignment_columns,
        "fte",
        "salary_amount"
    )


def assignment_field_changes(
    spark: SparkSession, source: Source, fields: Sequence[str] = AUDITED_FIELDS
) -> DataFrame:
    """Build an audit trail with one row per assignment version and changed field.

    A change is ``backdated`` if it was created after its effective date.
    """
    assignments = open_tables(spark, source).assignments
    is_backdated = (to_date("creation_date") > col(START)).alias("backdated")
    versions = with_previous(
        assignments.select(*VERSION_KEY, is_backdated, *fields).distinct(),
        ["assignment_id"],
        [START, "effective_sequence"],
        fields,
        split=has_large_group(assignments, ["assignment_id"]),
    )
    comparisons = [
        struct(
            lit(field).alias("field_name"),
            col("previous")[field].cast("string").alias("old_value"),
            col(field).cast("string").alias("new_value"),
        )
        for field in fields
    ]
    return (
        versions.where(col("previous").isNotNull())
        .select(*VERSION_KEY, inline(array(*comparisons)), "backdated")
        .where(~equal_null("old_value", "new_value"))
    )


def salary_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each salary increase or decrease, with its relative size and inferred ``cause``.

    The cause is ``position`` or ``hours`` if either changed on the same day, otherwise ``review``.
    It is ``unknown`` if the person had no post on that day or the day before.
    """
    tables = open_tables(spark, source)
    person_window = Window.partitionBy("person_id").orderBy("date_from")
    changes = (
        positive_salaries(tables.salaries)
        .groupBy("person_id", "date_from")
        .agg(F.max("salary_amount").alias("new_amount"))
        .withColumn("old_amount", lag("new_amount").over(person_window))
        .where(col("old_amount") != col("new_amount"))
    )

    tracked_columns = ["position_id", "normal_hours"]
    timeline = post_timeline(tables.assignments, *tracked_columns)
    change_type = (
        when(~equal_null(col("previous")[TO] + 1, FROM), "unknown")
        .when(~equal_null("previous.position_id", "position_id"), "position")
        .when(~equal_null("previous.normal_hours", "normal_hours"), "hours")
    )
    posts = with_previous(
        timeline, ["person_id"], [FROM], [TO, *tracked_columns], split=False
    ).select(
        "person_id", FROM, TO, *alias_columns(post_began=FROM, what_changed=change_type)
    )

    is_same_day = col("post_began") == col("date_from")
    inferred_cause = when(is_same_day.isNull(), "unknown").when(
        is_same_day, col("what_changed")
    )
    change_columns = alias_columns(
        change_ratio=col("new_amount").cast("double") / col("old_amount").cast("double")
        - 1,
        cause=coalesce(inferred_cause, lit("review")),
    )
    changes_with_posts = as_of_join(changes, posts, ["person_id"], "date_from")
    return changes_with_posts.select(
        "person_id", "date_from", "old_amount", "new_amount", *change_columns
    )
