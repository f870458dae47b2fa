"""Reconciliation controls that find amounts the journal omits or double-counts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    grouping,
    least,
    lit,
    when,
    zeroifnull,
)

from crewledger.functions import alias_columns
from crewledger.functions.dates import days_between_inclusive
from crewledger.functions.ledger import CREDIT_TAG, DEBIT_TAG
from crewledger.functions.numbers import to_cents, total
from crewledger.functions.text import fold_text
from crewledger.operators.joins import null_safe_join, union_all
from crewledger.operators.sizing import broadcast_if_small
from crewledger.operators.temporal import FROM, TO, is_valid_on
from crewledger.plans import pay
from crewledger.plans.journal.balances import balance_feeds
from crewledger.plans.journal.lines import (
    LINE_KEY,
    balance_postings,
    element_postings,
    filter_to_named_periods,
    postable_job_spans,
)
from crewledger.plans.journal.mappings import (
    balance_mappings,
    element_mappings,
    ledger_mappings,
)
from crewledger.plans.journal.report import debit_credit_totals
from crewledger.plans.pay import ACTION_ID, OWNER_KEY, PAYSLIP_KEY
from crewledger.plans.staff import latest_changes
from crewledger.settings import JOURNAL_PERIODS, RUN_DATE
from crewledger.sources.tables import Source, open_tables


def journal_trial_balance(
    spark: SparkSession,
    source: Source,
    period_names: Sequence[str] = JOURNAL_PERIODS,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return the journal's debit, credit and net per period end and memo, plus a total per date.

    ``overcount`` is the part of the net that comes from balances counted more than once.
    """
    tables = filter_to_named_periods(open_tables(spark, source), period_names)
    postings = union_all(
        [
            element_postings(tables).withColumn("deduped", explode(lit([False, True]))),
            balance_postings(tables, run_date).withColumn("deduped", lit(False)),
            balance_postings(tables, run_date, dedupe=True).withColumn(
                "deduped", lit(True)
            ),
        ]
    )
    debit, credit = (zeroifnull(to_cents(side)) for side in ("debit", "credit"))
    is_deduped = col("deduped")
    metrics = {
        "debit": total(debit, ~is_deduped),
        "credit": total(credit, ~is_deduped),
        "net": total(debit - credit, ~is_deduped),
        "deduped_net": total(debit - credit, is_deduped),
    }
    metrics["overcount"] = metrics["net"] - metrics["deduped_net"]
    keys = ["period_end", "header_memo"]
    return (
        debit_credit_totals(postings, ["deduped", *LINE_KEY])
        .groupingSets([keys, ["period_end"]], *keys)
        .agg(
            (grouping("header_memo") == 1).alias("is_total"),
            *[to_cents(metric).alias(name) for name, metric in metrics.items()],
        )
    )


def unmapped_pay(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise amounts with no valid ledger mapping for their element or any balance they feed.

    ``near_match`` flags elements with a mapping that differs only in case or whitespace, or that
    has an invalid tag.
    """
    tables = open_tables(spark, source)
    has_valid_tag = col("tag").isin(DEBIT_TAG, CREDIT_TAG)
    mapped_feeds = balance_feeds(tables.pay_inputs).join(
        balance_mappings(tables).where(has_valid_tag), "balance_name"
    )
    normalised_names = ledger_mappings(tables).select(
        *alias_columns(spelling=fold_text("header_memo"), near_match=lit(True))
    )
    unmapped_inputs = (
        tables.pay_inputs.where(pay.is_money_input())
        .join(element_mappings(tables).where(has_valid_tag), "element_name", "anti")
        .join(mapped_feeds, "input_value_id", "anti")
        .select(
            "input_value_id",
            "element_name",
            fold_text("element_name").alias("spelling"),
        )
        .join(normalised_names.distinct(), "spelling", "left")
        .fillna(False, ["near_match"])
    )
    return (
        pay.with_earnings_action(
            pay.amounts_for_inputs(tables, broadcast_if_small(unmapped_inputs)), tables
        )
        .where(~pay.is_retroactive())
        .groupBy("period_name", "element_name")
        .agg(
            count("*").alias("results"),
            total("amount").alias("amount_total"),
            bool_or("near_match").alias("near_match"),
        )
    )


def result_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise amounts by the number of jobs they match.

    The journal drops amounts with no match and duplicates those with several. ``id_level`` is the
    most specific payroll ID populated on the results.
    """
    tables = open_tables(spark, source)
    versions = pay.versions_on_processing_dates(
        tables, latest_changes(tables.assignments), "assignment_id", "primary_flag"
    )
    owner_match_counts = pay.aggregate_owner_versions(
        versions,
        count_distinct("assignment_id").alias("assignment_matches"),
        _sum_copies_where(col("primary_flag") == "Y").alias("main_matches"),
    )
    action_totals = (
        pay.money_amounts(tables)
        .groupBy(ACTION_ID, *pay.JOB_IDS)
        .agg(count("*").alias("results"), total("amount").alias("amount"))
        .join(pay.earnings_actions(tables), ACTION_ID)
    )
    id_level = (
        when(col("payroll_assignment_id").isNotNull(), "assignment")
        .when(col("payroll_term_id").isNotNull(), "term")
        .otherwise("relationship")
    )
    match_cols = ["assignment_matches", "main_matches"]
    return (
        null_safe_join(action_totals, owner_match_counts, OWNER_KEY, "left")
        .fillna(0, match_cols)
        .groupBy("period_name", id_level.alias("id_level"), *match_cols)
        .agg(F.sum("results").alias("results"), total("amount").alias("amount_total"))
    )


def period_endpoint_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return completed actions whose balances the journal drops or duplicates.

    The journal posts a balance once per job version valid on the period's first or last day. This
    lists actions where that count is not one, with the period's overlapping versions and covered
    days.
    """
    tables = open_tables(spark, source)
    actions = pay.completed_actions(tables)
    payslips = actions.select(*PAYSLIP_KEY, "start_date", "end_date").distinct()
    is_valid_at_endpoint = is_valid_on("start_date", FROM, TO) | is_valid_on(
        "end_date", FROM, TO
    )
    overlap_start = greatest("start_date", FROM)
    overlap_end = least("end_date", TO)
    overlaps_by_start = (
        payslips.join(postable_job_spans(tables), "person_id")
        .where(is_valid_at_endpoint | (overlap_start <= overlap_end))
        .groupBy(*PAYSLIP_KEY, overlap_start.alias("first_day"))
        .agg(
            F.max(overlap_end).alias("last_day"),
            _sum_copies_where(is_valid_at_endpoint).alias("endpoint_versions"),
            _sum_copies_where(overlap_start <= overlap_end).alias("overlap_versions"),
        )
    )
    payslip_window = Window.partitionBy(*PAYSLIP_KEY).orderBy("first_day")
    preceding_window = payslip_window.rowsBetween(Window.unboundedPreceding, -1)
    first_uncovered_day = greatest(
        "first_day", F.max("last_day").over(preceding_window) + 1
    )
    metric_cols = ["endpoint_versions", "overlap_versions", "covered_days"]
    coverage = (
        overlaps_by_start.withColumn(
            "covered_days", days_between_inclusive(first_uncovered_day, "last_day")
        )
        .groupBy(*PAYSLIP_KEY)
        .agg(*[F.sum(name).alias(name) for name in metric_cols])
    )
    return (
        actions.join(coverage, list(PAYSLIP_KEY), "left")
        .fillna(0, metric_cols)
        .where(col("endpoint_versions") != 1)
        .select(ACTION_ID, "person_id", "period_name", *metric_cols)
    )


def _sum_copies_where(condition: Column) -> Column:
    return F.sum(when(condition, col("copies")).otherwise(0))
