"""Benefit deductions excluded from the provider's cost report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, get, lit

from crewledger.functions import alias_columns
from crewledger.functions.labels import count_leading_true
from crewledger.operators.joins import null_safe_join
from crewledger.operators.sizing import broadcast_if_small
from crewledger.operators.temporal import to_spans, temporal_join, is_valid_on
from crewledger.operators.timelines import merge_spans
from crewledger.plans import pay
from crewledger.plans.benefits.catalogue import (
    COST_INPUT,
    benefit_items,
    input_groups,
    has_group_prefix,
)
from crewledger.plans.benefits.costs import (
    is_active_or_left_in_period,
    filter_to_run_months,
)
from crewledger.plans.pay import OWNER_KEY, PROCESSING_DATE, RESULT_KEY
from crewledger.plans.staff import SERVICE_KEY, main_versions
from crewledger.settings import RUN_DATE
from crewledger.sources.tables import Source, Tables, open_tables

# Exclusion reasons, indexed by the number of report checks an amount passes before its first failure.
REASONS = (
    "unknown_benefit",
    "input_not_valid",
    "no_main_job",
    "unknown_person",
    "no_service_period",
    "leaver",
    "not_enrolled",
)


def unreported_benefit_costs(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the month's benefit deductions missing from the cost report, with exclusion reasons.

    The cost report silently drops these rows. If an amount matches multiple jobs, the reason
    comes from the job that passes the most checks before failing.
    """
    tables = filter_to_run_months(open_tables(spark, source), [run_date])
    amounts = pay.with_earnings_action(
        pay.amounts_for_inputs(tables, _get_benefit_inputs(tables)), tables
    )
    amounts_with_holders = null_safe_join(
        amounts, _get_job_holders(tables), OWNER_KEY, "left"
    )

    enrolment_keys = ["holder_id", "element_type_id"]
    entries = to_spans(
        tables.element_entries, *alias_columns(holder_id="person_id"), "element_type_id"
    )
    enrolments = merge_spans(entries, enrolment_keys).withColumn("enrolled", lit(True))
    checks = [
        col("known_benefit"),
        is_valid_on(PROCESSING_DATE),
        col("holder_id").isNotNull(),
        *map(col, ("known_person", "has_service", "in_service", "enrolled")),
    ]
    return (
        temporal_join(
            amounts_with_holders, enrolments, enrolment_keys, PROCESSING_DATE, "left"
        )
        .groupBy(*RESULT_KEY, "person_id", "period_name", "element_name", "amount")
        .agg(get(lit(list(REASONS)), F.max(count_leading_true(checks))).alias("reason"))
        .dropna(subset=["reason"])
    )


def _get_benefit_inputs(tables: Tables) -> DataFrame:
    """Return cost inputs whose group is a known benefit or has the site's benefit prefix."""
    known_inputs = (
        input_groups(tables)
        .join(benefit_items(tables), "lookup_code", "semi")
        .select("input_value_id", lit(True).alias("known_benefit"))
    )
    inputs = tables.pay_inputs.where(col("input_name") == COST_INPUT)
    inputs = inputs.join(known_inputs.distinct(), "input_value_id", "left")
    has_benefit_prefix = has_group_prefix(tables.site.group_marker)
    return broadcast_if_small(inputs.where(col("known_benefit") | has_benefit_prefix))


def _get_job_holders(tables: Tables) -> DataFrame:
    """Return main job holders per result owner key, with person and service status flags."""
    known_people = tables.people.select(
        "person_id", lit(True).alias("known_person")
    ).distinct()
    jobs = (
        pay.versions_on_processing_dates(
            tables, main_versions(tables.assignments), *SERVICE_KEY
        )
        .join(known_people, "person_id", "left")
        .join(tables.service_periods, list(SERVICE_KEY), "left")
        .withColumnRenamed("person_id", "holder_id")
    )
    has_service = col("date_start").isNotNull()
    return pay.aggregate_owner_versions(
        jobs,
        bool_or("known_person").alias("known_person"),
        bool_or(has_service).alias("has_service"),
        bool_or(has_service & is_active_or_left_in_period()).alias("in_service"),
        by=("holder_id",),
    )
