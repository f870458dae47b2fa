"""The payroll journal in the general ledger's import format."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from crewledger.functions import alias_columns
from crewledger.functions.dates import format_date
from crewledger.functions.ledger import journal_id, journal_memo, net_to_debit_credit
from crewledger.functions.numbers import format_money, to_cents
from crewledger.operators.joins import union_all
from crewledger.plans.journal.lines import (
    LINE_KEY,
    balance_postings,
    element_postings,
    filter_to_named_periods,
)
from crewledger.settings import (
    CLOSED_PERIODS,
    JOURNAL_PERIODS,
    LAST_MONTH_END,
    RUN_DATE,
)
from crewledger.sites import Site
from crewledger.sources.schemas import select_schema
from crewledger.sources.tables import Source, Tables, open_tables


def payroll_journal(
    spark: SparkSession,
    source: Source,
    period_names: Sequence[str] = JOURNAL_PERIODS,
    run_date: date = RUN_DATE,
    dedupe: bool = False,
) -> DataFrame:
    """Return debit and credit totals for the named periods by period end, account and memo.

    Rows are ordered by memo, and debits and credits are never netted. ``dedupe`` counts each
    balance only once.
    """
    tables = filter_to_named_periods(open_tables(spark, source), period_names)
    return build_journal(tables, run_date, dedupe)


def build_journal(
    tables: Tables,
    run_date: date,
    dedupe: bool = False,
    by: Sequence[str] = (),
    balances: DataFrame | None = None,
) -> DataFrame:
    """Build the journal for all periods in ``tables``.

    ``by`` adds grouping columns, such as ``["period_name"]``. If a table of stored ``balances`` is
    provided, its values are posted without being recomputed.
    """
    return _format_journal(
        _compute_totals(tables, run_date, dedupe, by, balances), tables.site, by
    )


def journal_adjustments(
    spark: SparkSession,
    source: Source,
    period_names: Sequence[str] = CLOSED_PERIODS,
    posted_on: date = LAST_MONTH_END,
    dedupe: bool = False,
) -> DataFrame:
    """Return the lines that adjust a previously posted journal for late-arriving entries.

    Compares the journal as of ``posted_on`` with the current one. Each change in a line's net is
    returned as a debit or a credit, so a closed period does not have to be reposted.
    """
    tables = open_tables(spark, source)
    net = zeroifnull(to_cents("debit")) - zeroifnull(to_cents("credit"))
    current_totals, posted_totals = (
        _compute_totals(
            filter_to_named_periods(_nullify_lineage_columns(snapshot), period_names),
            posted_on,
            dedupe,
        )
        for snapshot in (tables, tables.as_entered_by(posted_on))
    )
    adjustments = (
        union_all(
            [
                current_totals.withColumn("movement", net),
                posted_totals.withColumn("movement", -net),
            ]
        )
        .groupBy(*LINE_KEY)
        .agg(F.sum("movement").alias("movement"))
        .where(col("movement") != 0)
        .select(*LINE_KEY, *net_to_debit_credit(col("movement")))
    )
    return _format_journal(adjustments, tables.site)


def debit_credit_totals(postings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum debits and credits per key without rounding. A side with no values is null."""
    agg_exprs = [
        F.sum(col(side) * col("repeats")).alias(side) for side in ("debit", "credit")
    ]
    return postings.groupBy(*keys).agg(*agg_exprs)


def _nullify_lineage_columns(tables: Tables) -> Tables:
    """Set the results' lineage columns to null so aggregations don't shuffle or store them."""
    lineage_fields = select_schema(
        "pay_results", ["run_result_id", "element_type_id", "creation_date"]
    )
    null_cols = {field.name: lit(None).cast(field.dataType) for field in lineage_fields}
    return tables.replace(pay_results=tables.pay_results.withColumns(null_cols))


def _compute_totals(
    tables: Tables,
    run_date: date,
    dedupe: bool,
    by: Sequence[str] = (),
    balances: DataFrame | None = None,
) -> DataFrame:
    postings = [
        element_postings(tables),
        balance_postings(tables, run_date, dedupe, balances),
    ]
    return debit_credit_totals(union_all(postings), [*by, *LINE_KEY])


def _format_journal(totals: DataFrame, site: Site, by: Sequence[str] = ()) -> DataFrame:
    unused_segment = lit(site.unused_segment)
    output_cols = alias_columns(
        External_Id=journal_id(
            "period_end", site.journal_id_suffix, site.fiscal_year_first_month
        ),
        Subsidiary=lit(site.subsidiary),
        Date=format_date("period_end"),
        Currency=lit(site.currency),
        Account="account",
        Account_Internal_ID="account_internal_id",
        Sales_Organisation=unused_segment,
        Item_Class=unused_segment,
        Item_class_Internal_id=unused_segment,
        Location=unused_segment,
        Business_Line=unused_segment,
        Debit=format_money("debit"),
        Credit=format_money("credit"),
        Header_Memo="header_memo",
        Line_Memo=journal_memo("period_end", site.memo_label),
    )
    sorted_totals = totals.orderBy(
        *by, "header_memo", "period_end", "account", "account_internal_id"
    )
    return sorted_totals.select(*by, *output_cols)
