"""Benefit enrolment trends and reconciliation against payroll deductions."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when, zeroifnull

from crewledger.functions import alias_columns
from crewledger.functions.dates import epoch_month, epoch_month_end
from crewledger.functions.numbers import TOTAL_TYPE
from crewledger.operators.joins import union_all
from crewledger.operators.sizing import broadcast_if_small, repartition_by_memory
from crewledger.operators.temporal import (
    FROM,
    TO,
    to_spans,
    to_counted_spans,
    filter_unexpired,
    temporal_join,
)
from crewledger.operators.timelines import merge_spans, to_month_end_spans
from crewledger.plans import pay
from crewledger.plans.benefits.catalogue import (
    COST_INPUT,
    benefit_elements,
    benefit_items,
    input_groups,
)
from crewledger.plans.pay import PROCESSING_DATE, PAYSLIP_KEY
from crewledger.settings import PAYROLL_HISTORY_START, RUN_DATE
from crewledger.sources.tables import Source, open_tables

# Approximate memory per (payslip, benefit element) row during aggregation.
_CASE_ROW_BYTES = 64


def benefit_uptake(
    spark: SparkSession,
    source: Source,
    first_month: date = PAYROLL_HISTORY_START,
    last_month: date = RUN_DATE,
) -> DataFrame:
    """Count month-end holders per benefit, plus starters and stoppers since the prior month end."""
    tables = open_tables(spark, source)
    benefit_codes = benefit_items(tables).select("lookup_code").distinct()
    element_lookup = (
        input_groups(tables).select("element_type_id", "lookup_code").distinct()
    )
    element_lookup = broadcast_if_small(
        element_lookup.join(benefit_codes, "lookup_code", "semi")
    )

    prior_month_end = first_month.replace(day=1) - timedelta(1)
    entries = filter_unexpired(tables.element_entries, prior_month_end).join(
        element_lookup, "element_type_id"
    )
    enrolment_keys = ["lookup_code", "person_id"]
    enrolment_spans = to_month_end_spans(
        to_spans(entries, *enrolment_keys), prior_month_end, last_month
    )
    counts = (
        merge_spans(enrolment_spans, enrolment_keys)
        .groupBy("lookup_code", FROM, TO)
        .count()
        .withColumn("month", explode(sequence(FROM, col(TO) + 1)))
    )

    def count_people_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    month = col("month")
    start_month = epoch_month(lit(first_month))
    end_month = epoch_month(lit(last_month))
    month_spine = benefit_codes.withColumn(
        "month", explode(sequence(start_month, end_month))
    )
    return (
        union_all([counts.where(month.between(start_month, end_month)), month_spine])
        .groupBy("lookup_code", epoch_month_end(month).alias("month_end"))
        .agg(
            count_people_if(month <= col(TO)).alias("holders"),
            count_people_if(month == col(FROM)).alias("starters"),
            count_people_if(month > col(TO)).alias("stoppers"),
        )
    )


def enrolment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find deductions with missing or multiple enrolment entries, and entries with no deduction."""
    tables = open_tables(spark, source)
    cost_inputs = tables.pay_inputs.where(col("input_name") == COST_INPUT)
    elements = benefit_elements(tables.replace(pay_inputs=cost_inputs))
    regular_actions = pay.completed_actions(tables).where(~pay.is_retroactive())
    payslips = regular_actions.select(*PAYSLIP_KEY, PROCESSING_DATE).distinct()

    group_keys = (*PAYSLIP_KEY, "element_type_id")
    entries = tables.element_entries.join(elements, "element_type_id", "semi")
    entries = to_counted_spans(
        pay.prune_expired_history(tables, entries), "person_id", "element_type_id"
    )
    # Entries fan out across payslips, so shuffle statistics greatly underestimate the join output.
    max_rows = tables.pay_actions.count() * elements.count()
    estimated_bytes = max_rows * _CASE_ROW_BYTES
    join_inputs = (
        repartition_by_memory(df, ["person_id"], estimated_bytes)
        for df in (payslips, entries)
    )
    enrolments = (
        temporal_join(*join_inputs, ["person_id"], PROCESSING_DATE)
        .groupBy(*group_keys)
        .agg(F.sum("copies").alias("copies"))
    )
    deductions = (
        pay.paid_amounts(tables)
        .join(elements, "element_type_id", "semi")
        .join(payslips, list(PAYSLIP_KEY), "semi")
    )
    reconciled = (
        repartition_by_memory(
            union_all([enrolments, deductions.select(*group_keys, "amount")]),
            group_keys,
            estimated_bytes,
        )
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                entries=zeroifnull(F.sum("copies")),
                paid=F.sum("amount").cast(TOTAL_TYPE),
            )
        )
    )
    finding = (
        when(col("paid").isNull(), "not_deducted")
        .when(col("entries") == 0, "not_enrolled")
        .when(col("entries") > 1, "several_entries")
    )
    return reconciled.withColumn("finding", finding).dropna(subset=["finding"])
