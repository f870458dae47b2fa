"""Payroll reconciliations: monthly variances, duplicate payments and staff record mismatches."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    collect_set,
    count_if,
    datediff,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from crewledger.functions import alias_columns
from crewledger.functions.dates import days_between_inclusive, month_start
from crewledger.functions.numbers import TOTAL_TYPE, divide_rounded, total
from crewledger.functions.rates import WEEKS_PER_YEAR
from crewledger.operators.temporal import overlap_join
from crewledger.plans import pay
from crewledger.plans.pay import ACTION_ID, PROCESSING_DATE, PAYSLIP_KEY
from crewledger.plans.staff import LEAVE_DATE, positive_salaries, salary_timeline
from crewledger.settings import PAYROLL_HISTORY_START, RUN_DATE
from crewledger.sources.tables import Source, open_tables


def pay_variance(
    spark: SparkSession,
    source: Source,
    first_month: date = PAYROLL_HISTORY_START,
    last_month: date = RUN_DATE,
    threshold: Decimal = Decimal("0.2"),
) -> DataFrame:
    """Find people whose relative month-over-month change in gross pay exceeds ``threshold``.

    Each month after ``first_month`` is compared, so starters and leavers appear too.
    ``main_element`` is the element with the largest absolute change.
    """
    start = first_month.replace(day=1)
    end = last_month.replace(day=1)
    month = month_start(PROCESSING_DATE)
    amount = col("amount")
    # Each amount contributes a positive delta to its own month and a negative delta to the next.
    monthly_deltas = array(
        struct(*alias_columns(pay_month=month, change=amount, gross=amount)),
        struct(
            *alias_columns(
                pay_month=add_months(month, 1), change=-amount, gross=lit(None)
            )
        ),
    )
    per_element = (
        pay.paid_amounts(open_tables(spark, source))
        .where(pay.is_earning() & month.between(start, end))
        .select("person_id", "element_name", inline(monthly_deltas))
        .where((col("pay_month") > start) & (col("pay_month") <= end))
        .groupBy("person_id", "pay_month", "element_name")
        .agg(total("change").alias("change"), total("gross").alias("gross"))
    )
    top_contributor = F.min(struct(-F.abs("change"), "element_name", "change"))
    per_person = per_element.groupBy("person_id", "pay_month").agg(
        total(col("gross") - col("change")).alias("previous_gross"),
        total("gross").alias("gross"),
        top_contributor["element_name"].alias("main_element"),
        top_contributor["change"].alias("main_change"),
    )
    abs_change = F.abs(col("gross") - col("previous_gross"))
    return per_person.where(abs_change > F.abs("previous_gross") * threshold)


def duplicate_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Find identical earnings paid to a person more than once in a period, net of reversals."""
    amount = col("amount")
    duplicate_count = col("payments") - col("reversals") - 1
    group_keys = (*PAYSLIP_KEY, "element_type_id")
    payment_counts = (
        pay.paid_amounts(open_tables(spark, source))
        .where(pay.is_earning() & (amount != 0))
        .groupBy(*group_keys, F.abs(amount).alias("size"))
        .agg(
            count_if(amount > 0).alias("payments"),
            count_if(amount < 0).alias("reversals"),
            sort_array(collect_set(when(amount > 0, col(ACTION_ID)))).alias(
                "action_ids"
            ),
        )
        .withColumnRenamed("size", "amount")
    )
    excess = (amount * duplicate_count).cast(TOTAL_TYPE).alias("excess")
    duplicates = payment_counts.where(duplicate_count > 0)
    return duplicates.select(
        *group_keys, amount, "payments", "reversals", excess, "action_ids"
    )


def payments_after_leaving(spark: SparkSession, source: Source) -> DataFrame:
    """Find net pay for periods that start after a person's leave date and overlap no service."""
    tables = open_tables(spark, source)
    payslips = (
        pay.action_totals(tables, pay.is_net_pay())
        .join(pay.completed_actions(tables), ACTION_ID)
        .groupBy(*PAYSLIP_KEY, "start_date", "end_date")
        .agg(total("amount").alias("net_paid"))
        .where(col("net_paid") > 0)
    )
    # least() ignores nulls, so a service period without a leave date is open-ended.
    in_service = greatest("date_start", "start_date") <= least(LEAVE_DATE, "end_date")
    prior_leave_date = when(col(LEAVE_DATE) < col("start_date"), col(LEAVE_DATE))
    days_after = datediff("start_date", "leave_date").alias("days_after")
    service_periods = tables.service_periods.select(
        "person_id", "date_start", LEAVE_DATE
    ).distinct()
    return (
        payslips.join(service_periods, "person_id")
        .groupBy(*payslips.columns)
        .agg(
            bool_or(in_service).alias("in_service"),
            F.max(prior_leave_date).alias("leave_date"),
        )
        .where(~col("in_service") & col("leave_date").isNotNull())
        .select(*PAYSLIP_KEY, "leave_date", days_after, "net_paid")
    )


def salary_pay_reconciliation(
    spark: SparkSession,
    source: Source,
    element_name: str = "Basic Salary",
    tolerance: Decimal = Decimal("1.00"),
) -> DataFrame:
    """Find payslips whose basic pay differs from the salary on record, prorated by day.

    A seven-day period counts as 1/52 of a year and any other period as 1/12.
    """
    tables = open_tables(spark, source)
    payslips = (
        pay.completed_actions(tables)
        .where(col("start_date") <= col("end_date"))
        .join(
            pay.action_totals(tables, col("element_name") == element_name),
            ACTION_ID,
            "left",
        )
        .groupBy(*PAYSLIP_KEY, "start_date", "end_date")
        .agg(total("amount").alias("paid"))
    )
    recent_salaries = pay.prune_expired_history(tables, tables.salaries, "date_to")
    salaries = salary_timeline(positive_salaries(recent_salaries))

    days = days_between_inclusive("start_date", "end_date")
    periods_per_year = when(days == 7, WEEKS_PER_YEAR).otherwise(12)
    expected = divide_rounded(
        "salary_days", days * periods_per_year, DecimalType(18, 2)
    )
    return (
        overlap_join(
            payslips, salaries, ["person_id"], "start_date", "end_date", "left"
        )
        .groupBy(*payslips.columns)
        .agg(total(col("salary_amount") * col("shared_days")).alias("salary_days"))
        .select(*PAYSLIP_KEY, expected.alias("expected"), "paid")
        .withColumn("difference", (col("paid") - col("expected")).cast(TOTAL_TYPE))
        .where(F.abs("difference") > tolerance)
    )
