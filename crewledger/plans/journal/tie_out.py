"""Reconcile each line of a posted journal against actual payroll amounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date, when, zeroifnull

from crewledger.functions import alias_columns
from crewledger.functions.dates import DAY_FIRST_FORMAT
from crewledger.functions.ledger import CREDIT_TAG, DEBIT_TAG
from crewledger.functions.numbers import to_cents, total
from crewledger.operators.joins import union_all
from crewledger.plans import pay
from crewledger.plans.journal.balances import select_stored_dimension
from crewledger.plans.journal.lines import LINE_KEY
from crewledger.plans.journal.mappings import balance_mappings, element_mappings
from crewledger.sources.tables import Tables


def reconcile_journal(
    journal: DataFrame, tables: Tables, balances: DataFrame
) -> DataFrame:
    """Return the net ``posted``, the net ``due`` and their ``difference`` for each ledger line.

    ``due`` covers everything that completed actions in the periods of ``tables`` paid or added to
    their stored ``balances``, regardless of job attributes or duplicate job versions.
    """
    net = zeroifnull(to_cents("Debit")) - zeroifnull(to_cents("Credit"))
    posted_lines = journal.select(
        *alias_columns(
            period_end=to_date("Date", DAY_FIRST_FORMAT),
            account="Account",
            account_internal_id="Account_Internal_ID",
            header_memo="Header_Memo",
            posted=net,
        )
    )
    run_balances = pay.with_earnings_action(
        select_stored_dimension(balances, "run_value"), tables
    )
    posted_and_due = [
        posted_lines,
        _compute_amounts_due(
            pay.earnings_amounts(tables),
            "amount",
            element_mappings(tables),
            "element_name",
        ),
        _compute_amounts_due(
            run_balances, "run_value", balance_mappings(tables), "balance_name"
        ),
    ]
    agg_exprs = alias_columns(
        posted=to_cents(total("posted")), due=to_cents(total("due"))
    )
    line_totals = union_all(posted_and_due).groupBy(*LINE_KEY).agg(*agg_exprs)
    return line_totals.withColumn("difference", to_cents(col("posted") - col("due")))


def _compute_amounts_due(
    facts: DataFrame, value_col: str, mappings: DataFrame, join_key: str
) -> DataFrame:
    totals = (
        facts.where(pay.is_completed())
        .groupBy(col("end_date").alias("period_end"), join_key)
        .agg(total(value_col).alias("due"))
    )
    valid_mappings = mappings.where(col("tag").isin(DEBIT_TAG, CREDIT_TAG))
    distinct_mappings = valid_mappings.drop("lookup_code", "language").distinct()
    signed_amount = when(col("tag") == DEBIT_TAG, col("due")).otherwise(-col("due"))
    return totals.join(distinct_mappings, join_key).select(
        *LINE_KEY, signed_amount.alias("due")
    )
