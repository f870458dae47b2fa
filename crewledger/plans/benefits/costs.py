"""Monthly benefit costs per employee.

A zero cost means nothing was deducted, so every employee with a job is zero-filled for each benefit
that has no payroll result. A result that cannot be reported, such as one without an enrolment,
produces no row at all. See ``unreported_benefit_costs`` for those results.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    collect_set,
    count,
    explode,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from crewledger.functions import alias_columns
from crewledger.functions.dates import month_start
from crewledger.functions.numbers import format_minimal, is_amount, total
from crewledger.operators.joins import null_safe_join, union_all, expand_wildcard_keys
from crewledger.operators.lookups import in_language
from crewledger.operators.ranking import greatest_per_key
from crewledger.operators.sizing import (
    broadcast_if_small,
    distinct_values_array,
    estimate_task_count,
)
from crewledger.operators.temporal import (
    END,
    START,
    to_counted_spans,
    temporal_join,
    is_valid_on,
)
from crewledger.operators.timelines import merge_spans
from crewledger.plans import pay
from crewledger.plans.benefits.catalogue import COST_INPUT, benefit_items, input_groups
from crewledger.plans.pay import JOB_IDS, OWNER_KEY, PROCESSING_DATE, RELATIONSHIP_ID
from crewledger.plans.staff import LEAVE_DATE, SERVICE_KEY, VERSION_KEY, main_versions
from crewledger.settings import RUN_DATE
from crewledger.sources.tables import Source, Tables, open_tables

MONTH = "report_month"
_BENEFIT_COLUMNS = ("CategoryKey", "ItemExternalID", "ItemName", "Type")
# Approximate memory per report row during aggregation and sorting.
_COST_ROW_BYTES = 500


def benefit_costs(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    language: str | None = None,
    dedupe: bool = False,
) -> DataFrame:
    """Return costs per employee and benefit for the month of ``run_date``, sorted by employee number.

    In the provider's report, an amount is counted once per person version, concurrent entry,
    duplicate job version and benefit translation. Set ``dedupe`` to count it only once.
    """
    tables = filter_to_run_months(
        open_tables(spark, source, language=language), [run_date]
    )
    return compute_monthly_costs(tables, [run_date], dedupe).drop(MONTH)


def filter_to_run_months(tables: Tables, run_dates: Sequence[date]) -> Tables:
    """Filter the tables to pay periods processed in the months of ``run_dates``.

    Keeps only results whose input has an element group, plus invalid money values to be quarantined.
    """
    months = [run_date.replace(day=1) for run_date in run_dates]
    result_filter = (size("element_groups") > 0) | (
        pay.is_money_input() & ~is_amount("result_value")
    )
    return pay.filter_to_periods(
        tables, month_start(PROCESSING_DATE).isin(months), result_filter
    )


def compute_monthly_costs(
    tables: Tables, run_dates: Sequence[date], dedupe: bool = False
) -> DataFrame:
    """Compute the cost report for multiple months, given one run date per month.

    ``tables`` must come from ``filter_to_run_months``.
    """
    # Actual cost rows carry their own group. Job rows expand to a zero for each group with no result.
    facts = union_all(
        [_compute_actual_costs(tables, dedupe), _jobs_with_results(tables, run_dates)]
    )
    is_actual = col("groups_with_results").isNull()
    all_group_keys = distinct_values_array(input_groups(tables), "group_key")
    group_keys = when(is_actual, array("group_key")).otherwise(
        array_except(all_group_keys, "groups_with_results")
    )
    matches_language = in_language(tables.site.language, match_source=True)
    is_reported = matches_language | (is_actual & lit(not dedupe))

    # Range-partition the facts before exploding the zero rows. Aggregation and sorting then run
    # within each partition, so the employee-benefit cross product is never shuffled.
    sort_columns = (col(MONTH), asc_nulls_last("EmployeeNumber"))
    # Size partitions from the estimated exploded row count, which shuffle statistics do not reflect.
    group_count = input_groups(tables).select("group_key").distinct().count()
    estimated_rows = tables.people.count() * len(run_dates) * group_count
    num_partitions = estimate_task_count(tables.spark, estimated_rows * _COST_ROW_BYTES)
    repartition_args = (
        (num_partitions, *sort_columns) if num_partitions else sort_columns
    )
    return (
        _with_employee_number(facts, tables, run_dates, dedupe)
        .groupBy(MONTH, "EmployeeNumber", "group_key", "groups_with_results")
        .agg(total(col("amount") * col("person_versions")).alias("cost"))
        .repartitionByRange(*repartition_args)
        .withColumn("group_key", explode(group_keys))
        .join(_build_benefit_lookup(tables), "group_key")
        .where(is_reported)
        .groupBy(MONTH, "EmployeeNumber", *_BENEFIT_COLUMNS)
        .agg(format_minimal(F.sum("cost")).alias("EmployeeCost"))
        .orderBy(*sort_columns, *_BENEFIT_COLUMNS)
    )


def is_active_or_left_in_period() -> Column:
    """Check whether the leave date is null or in the same month as the pay period start."""
    return col(LEAVE_DATE).isNull() | (
        month_start(LEAVE_DATE) == month_start("start_date")
    )


def _build_benefit_lookup(tables: Tables) -> DataFrame:
    groups = input_groups(tables).drop("input_value_id", "element_type_id").distinct()
    columns = alias_columns(
        CategoryKey="description",
        ItemExternalID="lookup_code",
        ItemName="meaning",
        Type="group_description",
    )
    benefits = groups.join(benefit_items(tables), "lookup_code")
    return broadcast_if_small(
        benefits.select("group_key", "language", "source_lang", *columns)
    )


def _with_employee_number(
    df: DataFrame, tables: Tables, run_dates: Sequence[date], dedupe: bool
) -> DataFrame:
    """Join each of a person's ``EmployeeNumber`` values, with its count of ``person_versions``."""
    people, join_keys = tables.people, ["person_id"]
    if dedupe:
        join_keys = [MONTH, "person_id"]
        people = greatest_per_key(
            _snapshot_on_run_dates(people, run_dates), join_keys, [START]
        )
    grouped_people = people.groupBy(
        *join_keys, col("person_number").alias("EmployeeNumber")
    )
    return df.join(grouped_people.agg(count("*").alias("person_versions")), join_keys)


def _snapshot_on_run_dates(history: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Return a snapshot of ``history`` as of each run date, tagged with its report month."""
    run_date_array = lit(list(run_dates)).cast("array<date>")
    return (
        history.where(
            (col(START) <= array_max(run_date_array))
            & (col(END) >= array_min(run_date_array))
        )
        .withColumn("run_date", explode(run_date_array))
        .where(is_valid_on("run_date"))
        .withColumn(MONTH, month_start("run_date"))
    )


def _compute_actual_costs(tables: Tables, dedupe: bool) -> DataFrame:
    """Compute deducted amounts by month, person and group for enrolled employees in service."""
    versions = main_versions(tables.assignments).withColumn(
        "version", struct(*VERSION_KEY)
    )
    in_service_versions = (
        pay.versions_on_processing_dates(tables, versions, "version", *SERVICE_KEY)
        .join(tables.service_periods, list(SERVICE_KEY))
        .where(is_active_or_left_in_period())
    )
    job_count = count("*") if dedupe else F.sum("copies")
    owners = pay.aggregate_owner_versions(
        in_service_versions, job_count.alias("jobs"), by=("person_id",)
    )

    amounts = (
        pay.earnings_amounts(tables)
        .where((col("input_name") == COST_INPUT) & (size("element_groups") > 0))
        .where(is_valid_on(PROCESSING_DATE))
        .drop("person_id")
    )
    enrolment_keys = ["person_id", "element_type_id"]
    person_amounts = (
        null_safe_join(amounts, owners, OWNER_KEY)
        .groupBy(*enrolment_keys, PROCESSING_DATE, "input_value_id")
        .agg(F.sum(col("amount") * col("jobs")).alias("amount"))
    )
    entries = to_counted_spans(
        pay.prune_expired_history(tables, tables.element_entries), *enrolment_keys
    )
    if dedupe:
        entries = merge_spans(entries, enrolment_keys).withColumn("copies", lit(1))
    return (
        temporal_join(person_amounts, entries, enrolment_keys, PROCESSING_DATE)
        .join(input_groups(tables), "input_value_id")
        .withColumns(
            {
                MONTH: month_start(PROCESSING_DATE),
                "amount": col("amount") * col("copies"),
            }
        )
        .select(MONTH, "person_id", "group_key", "amount")
    )


def _jobs_with_results(tables: Tables, run_dates: Sequence[date]) -> DataFrame:
    """Return each main job valid on a run date, with the groups it has results for that month."""
    job_keys = (MONTH, "person_id", RELATIONSHIP_ID, *JOB_IDS)
    jobs = (
        _snapshot_on_run_dates(main_versions(tables.assignments), run_dates)
        .select(*job_keys)
        .distinct()
    )

    join_keys = (MONTH, RELATIONSHIP_ID, *JOB_IDS)
    results_with_groups = pay.results(tables).join(
        input_groups(tables), "input_value_id"
    )
    result_groups = (
        pay.with_earnings_action(results_with_groups, tables)
        .withColumn(MONTH, month_start(PROCESSING_DATE))
        .select(*join_keys, "group_key")
        .distinct()
    )
    expanded_jobs = expand_wildcard_keys(
        jobs.withColumn("job", struct(*job_keys)), JOB_IDS
    )
    matched_groups = null_safe_join(expanded_jobs, result_groups, join_keys)
    return (
        union_all([jobs, matched_groups.select("job.*", "group_key")])
        .groupBy(*job_keys)
        .agg(sort_array(collect_set("group_key")).alias("groups_with_results"))
    )
