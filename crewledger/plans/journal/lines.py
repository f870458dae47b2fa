"""Journal detail lines, built from payroll results and period-to-date balances.

A line counts once for every matching job and person version. A *posting* is a line with that count
in ``repeats``, so aggregations can multiply by it and avoid join fan-out.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    nullifzero,
    size,
    upper,
    when,
)

from crewledger.functions.ledger import debit_credit
from crewledger.functions.numbers import to_cents
from crewledger.operators.joins import null_safe_join, repeat_rows
from crewledger.operators.ranking import greatest_per_key
from crewledger.operators.temporal import (
    to_spans,
    to_counted_spans,
    period_endpoint_join,
    temporal_join,
    is_valid_on,
)
from crewledger.plans import pay
from crewledger.plans.journal.balances import compute_balances, lookup_stored_balances
from crewledger.plans.journal.mappings import balance_mappings, element_mappings
from crewledger.plans.pay import (
    ACTION_ID,
    OWNER_KEY,
    PROCESSING_DATE,
    PAYSLIP_KEY,
    PERIOD_ID,
    RELATIONSHIP_ID,
    RESULT_KEY,
)
from crewledger.plans.staff import is_active_employee, main_versions
from crewledger.settings import JOURNAL_PERIODS, RUN_DATE
from crewledger.sources.tables import Source, Tables, open_tables

LINE_KEY = ("period_end", "account", "account_internal_id", "header_memo")


def filter_to_named_periods(tables: Tables, period_names: Sequence[str]) -> Tables:
    """Filter the tables to the named earnings periods, across all payrolls."""
    is_relevant_input = (
        pay.is_money_input() | _is_entered_amount() | (size("balance_feeds") > 0)
    )
    return pay.filter_to_periods(
        tables, col("period_name").isin(*period_names), is_relevant_input
    )


def journal_element_lines(
    spark: SparkSession, source: Source, period_names: Sequence[str] = JOURNAL_PERIODS
) -> DataFrame:
    """Return a debit or credit line for each mapped, non-retroactive amount in the periods."""
    return element_lines(
        filter_to_named_periods(open_tables(spark, source), period_names)
    )


def journal_balance_lines(
    spark: SparkSession,
    source: Source,
    period_names: Sequence[str] = JOURNAL_PERIODS,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return a debit or credit line for each mapped balance of each completed employee action."""
    postings = balance_postings(
        filter_to_named_periods(open_tables(spark, source), period_names), run_date
    )
    return repeat_rows(postings.drop("period_name"), "repeats")


def element_lines(tables: Tables) -> DataFrame:
    """Expand ``element_postings`` into one row per repeat."""
    return repeat_rows(element_postings(tables).drop("period_name"), "repeats")


def element_postings(tables: Tables) -> DataFrame:
    """Return postings for amounts with a valid input, main job and person on the processing date."""
    job_versions = pay.versions_on_processing_dates(
        tables, main_versions(tables.assignments), "person_id"
    )
    person_job_versions = temporal_join(
        job_versions.groupBy(*OWNER_KEY, PROCESSING_DATE, "person_id").agg(
            F.sum("copies").alias("jobs")
        ),
        to_spans(tables.people, "person_id"),
        ["person_id"],
        PROCESSING_DATE,
    )
    repeats_by_owner = pay.aggregate_owner_versions(
        person_job_versions, F.sum("jobs").alias("repeats")
    )
    amounts = pay.earnings_amounts(tables).where(
        ~pay.is_retroactive() & is_valid_on(PROCESSING_DATE)
    )
    mappings = element_mappings(tables)
    # Drop unmapped amounts before the shuffle, and defer the mapping fan-out until after it.
    mapped_amounts = amounts.join(mappings, "element_name", "semi")
    return (
        null_safe_join(mapped_amounts, repeats_by_owner, OWNER_KEY)
        .join(mappings, "element_name")
        .withColumnRenamed("end_date", "period_end")
        .select(
            *RESULT_KEY,
            "period_name",
            *LINE_KEY,
            *debit_credit("amount", "tag"),
            "repeats"
        )
    )


def balance_postings(
    tables: Tables,
    run_date: date,
    dedupe: bool = False,
    balances: DataFrame | None = None,
) -> DataFrame:
    """Return postings for period-to-date balances, rounded to cents. Zero balances post as null.

    By default, every run in a period posts its full period-to-date value, and if N mappings share a
    name, each counts N times. ``dedupe`` posts only a relationship's last run in each period, once.
    Balances are computed from the results unless a table of stored ``balances`` is provided.
    """
    mappings = balance_mappings(tables)
    actions = _with_version_counts(tables, run_date, dedupe)
    if balances is None:
        action_balances = compute_balances(tables, actions, mappings)
    else:
        action_balances = lookup_stored_balances(balances, actions, mappings)
    repeats = lit(1) if dedupe else col("versions") * col("namesakes")
    mapping_count = count("*").over(Window.partitionBy("balance_name"))
    debit_credit_cols = debit_credit("balance", "tag")
    return (
        action_balances.where(col("versions").isNotNull())
        .join(mappings.withColumn("namesakes", mapping_count), "balance_name")
        .withColumns({"balance": to_cents(nullifzero("ptd_value")), "repeats": repeats})
        .withColumnRenamed("end_date", "period_end")
        .select(
            ACTION_ID,
            "period_name",
            *LINE_KEY,
            "balance",
            *debit_credit_cols,
            "repeats"
        )
    )


def _is_entered_amount() -> Column:
    return upper("base_name") == "AMOUNT"


def _with_version_counts(tables: Tables, run_date: date, dedupe: bool) -> DataFrame:
    """Return all earnings actions with a ``versions`` count, null where no balances are posted."""
    amount_inputs = tables.pay_inputs.where(_is_entered_amount())
    amount_results = pay.results(tables).join(amount_inputs, "input_value_id", "semi")
    actions_with_entry = (
        amount_results.select(ACTION_ID).distinct().withColumn("has_entry", lit(True))
    )
    is_postable = pay.is_completed() & col("has_entry")
    actions = (
        pay.earnings_actions(tables)
        .join(_count_versions(tables, run_date), list(PAYSLIP_KEY), "left")
        .join(actions_with_entry, ACTION_ID, "left")
        .withColumn("versions", when(is_postable, col("versions")))
    )
    if not dedupe:
        return actions
    postable_actions = actions.dropna(subset="versions")
    latest_actions = greatest_per_key(
        postable_actions, [RELATIONSHIP_ID, PERIOD_ID], ["action_sequence", ACTION_ID]
    )
    return pay.earnings_actions(tables).join(
        latest_actions.select(ACTION_ID, "versions"), ACTION_ID, "left"
    )


def postable_job_spans(tables: Tables) -> DataFrame:
    """Return the counted spans of active main employee jobs, during which balances are posted."""
    is_in_scope = is_active_employee() & (
        col("legislation_code") == tables.site.legislation
    )
    versions = pay.prune_expired_history(tables, main_versions(tables.assignments))
    return to_counted_spans(versions.where(is_in_scope), "person_id")


def _count_versions(tables: Tables, run_date: date) -> DataFrame:
    """Count the matching job and person version pairs per person and period.

    Job versions must be valid on the period's first or last day, and person versions on the run
    date. People with no version valid on the period's last day are excluded.
    """
    payslips = (
        pay.completed_actions(tables)
        .select(*PAYSLIP_KEY, "start_date", "end_date")
        .distinct()
    )
    job_versions = period_endpoint_join(
        payslips, postable_job_spans(tables), ["person_id"], "start_date", "end_date"
    )
    return (
        job_versions.groupBy(*PAYSLIP_KEY, "end_date")
        .agg(F.sum("copies").alias("jobs"))
        .join(tables.people, "person_id")
        .groupBy(*PAYSLIP_KEY)
        .agg(
            F.sum(when(is_valid_on(run_date), col("jobs"))).alias("versions"),
            bool_or(is_valid_on("end_date")).alias("known_at_period_end"),
        )
        .where(col("versions").isNotNull() & col("known_at_period_end"))
    )
