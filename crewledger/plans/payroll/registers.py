"""Payroll registers by person and by element."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    sort_array,
    struct,
    when,
)

from crewledger.functions.dates import epoch_month
from crewledger.functions.numbers import TOTAL_TYPE, total, weighted_sum
from crewledger.operators.nesting import sorted_list
from crewledger.operators.ordered import running_totals
from crewledger.plans import pay
from crewledger.plans.pay import ACTION_ID, PAYSLIP_KEY, RESULT_KEY
from crewledger.sources.tables import Source, open_tables

# Maps each register column to the input classification that it sums.
_REGISTER_COLUMNS = {
    "gross": "Earnings",
    "deductions": "Deductions",
    "employer_charges": "Employer Charges",
    "net_paid": "Payments",
}

# Net pay is rounded to cents in each action, so allow this much rounding error per action.
_TOLERANCE_PER_ACTION = Decimal("0.01")


def gross_to_net(spark: SparkSession, source: Source) -> DataFrame:
    """Build the register per person and period, flagging whether gross less deductions equals net."""
    tables = open_tables(spark, source)
    sums = [
        weighted_sum(
            "amount", (col("classification") == classification).cast("int")
        ).alias(name)
        for name, classification in _REGISTER_COLUMNS.items()
    ]
    difference = (col("gross") - col("deductions") - col("net_paid")).cast(TOTAL_TYPE)
    return (
        pay.money_amounts(tables)
        .groupBy(ACTION_ID)
        .agg(*sums)
        .join(pay.completed_actions(tables), ACTION_ID)
        .groupBy(*PAYSLIP_KEY)
        .agg(
            count("*").alias("actions"),
            *[total(name).alias(name) for name in _REGISTER_COLUMNS]
        )
        .withColumn("difference", difference)
        .withColumn(
            "balanced", F.abs("difference") <= col("actions") * _TOLERANCE_PER_ACTION
        )
    )


def payslip_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Build a nested payslip per person and period, with ordered actions and their lines."""
    tables = open_tables(spark, source)
    per_action = (
        pay.money_amounts(tables)
        .groupBy(ACTION_ID)
        .agg(
            collect_list(struct("classification", "element_name", "amount")).alias(
                "lines"
            ),
            total("amount", col("classification") == "Payments").alias("net_pay"),
        )
    )
    action = struct(
        ACTION_ID,
        pay.is_retroactive().alias("retroactive"),
        sorted_list("lines").alias("lines"),
    )
    sorted_actions = sort_array(
        collect_list(struct("action_sequence", action.alias("action")))
    )
    return (
        pay.completed_actions(tables)
        .join(per_action, ACTION_ID, "left")
        .groupBy(*PAYSLIP_KEY, "period_name")
        .agg(
            total("net_pay").alias("net_pay"), sorted_actions["action"].alias("actions")
        )
    )


def element_running_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return paid amounts with a line number and running total per element, in processing order."""
    amounts = pay.paid_amounts(open_tables(spark, source))
    lines = running_totals(
        amounts.select(*RESULT_KEY, "element_type_id", "action_sequence", "amount"),
        ["element_type_id"],
        ["action_sequence", *RESULT_KEY],
        {"line_number": lit(1), "running_total": "amount"},
    )
    running_total = col("running_total").cast(TOTAL_TYPE)
    return lines.select(
        *RESULT_KEY, "element_type_id", "line_number", "amount", running_total
    )


def retro_pay_by_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate retroactive pay by corrected period, element and delay in months.

    ``restated_amount`` is the original pay plus all corrections up to that delay.
    """
    group_keys = ["period_name", "element_name"]
    delay = epoch_month("action_created") - epoch_month("end_date")
    # Original pay forms the group with a null delay, which sorts before all corrections.
    totals = (
        pay.paid_amounts(open_tables(spark, source))
        .groupBy(*group_keys, when(pay.is_retroactive(), delay).alias("delay_months"))
        .agg(
            count_distinct(when(pay.is_retroactive(), col("person_id"))).alias(
                "people"
            ),
            total("amount").alias("retro_amount"),
        )
    )
    cumulative_window = Window.partitionBy(*group_keys).orderBy(
        asc_nulls_first("delay_months")
    )
    original_amount = when(col("delay_months").isNull(), col("retro_amount")).otherwise(
        0
    )
    return totals.withColumns(
        {
            "original_amount": F.sum(original_amount)
            .over(cumulative_window)
            .cast(TOTAL_TYPE),
            "restated_amount": F.sum("retro_amount")
            .over(cumulative_window)
            .cast(TOTAL_TYPE),
        }
    ).dropna(subset=["delay_months"])
