"""Incrementally aggregate payroll results into ledger totals and balances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size
from pyspark.sql.types import IntegerType, LongType

from crewledger.functions import alias_columns
from crewledger.functions.dates import fiscal_year
from crewledger.functions.ledger import debit_credit
from crewledger.functions.numbers import TOTAL_TYPE
from crewledger.operators.lookups import in_language
from crewledger.plans import pay
from crewledger.plans.journal.balances import balance_feeds
from crewledger.plans.journal.mappings import element_mappings
from crewledger.sources.schemas import ID, SCHEMAS, TEXT, make_struct
from crewledger.sources.tables import Source, Tables, open_tables
from crewledger.storage.incremental import AppendTable, KeyedTable
from crewledger.storage.paths import Location, StoragePath
from crewledger.storage.workspace import resolve_output_folder
from crewledger.streaming.arrivals import BATCH_BYTES, BatchBytes, read_table_stream
from crewledger.streaming.job import StreamJob

_LEDGER_TOTAL_SCHEMA = make_struct(
    period_name=TEXT,
    lookup_code=TEXT,
    results=LongType(),
    debit=TOTAL_TYPE,
    credit=TOTAL_TYPE,
)
_YEAR_BALANCE_SCHEMA = make_struct(
    payroll_relationship_id=ID,
    fiscal_year=IntegerType(),
    balance_name=TEXT,
    balance_value=TOTAL_TYPE,
    last_action_sequence=LongType(),
)


def ledger_totals_job(
    results: DataFrame, tables: Tables, folder: StoragePath
) -> StreamJob:
    """Add each batch's non-retroactive amounts to ``totals`` by period name and element mapping.

    Malformed monetary values are written to the sibling ``quarantine`` table.
    """
    table = KeyedTable(
        folder / "totals", _LEDGER_TOTAL_SCHEMA, ["period_name", "lookup_code"]
    )
    quarantine = AppendTable(folder / "quarantine", SCHEMAS["pay_results"])
    mappings = element_mappings(tables).where(in_language(tables.site.language))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_tables = tables.replace(pay_results=batch_df)
        quarantine.append(pay.malformed_amounts(batch_tables), batch_id)
        ledger_lines = (
            pay.earnings_amounts(batch_tables)
            .where(~pay.is_retroactive())
            .join(mappings, "element_name")
            .select(
                *table.keys, lit(1).alias("results"), *debit_credit("amount", "tag")
            )
        )
        table.accumulate(
            ledger_lines, dict.fromkeys(("results", "debit", "credit"), F.sum), batch_id
        )

    return StreamJob(results, table, process_batch)


def ledger_totals_stream(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    batch_bytes: BatchBytes = BATCH_BYTES,
) -> DataFrame:
    """Stream the payroll results into debit and credit totals per period and element mapping."""
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, output, "ledger-totals")
    results = read_table_stream(tables, "pay_results", batch_bytes)
    return ledger_totals_job(results, tables, folder).catch_up()


def year_balances_job(
    results: DataFrame, tables: Tables, folder: StoragePath
) -> StreamJob:
    """Maintain fiscal-year balances per relationship, posting corrections to the original year."""
    table = KeyedTable(
        folder,
        _YEAR_BALANCE_SCHEMA,
        [pay.RELATIONSHIP_ID, "fiscal_year", "balance_name"],
    )
    balance_inputs = tables.pay_inputs.where(size("balance_feeds") > 0)
    columns = alias_columns(
        fiscal_year=fiscal_year("end_date", tables.site.fiscal_year_first_month),
        balance_value=col("amount") * col("scale"),
        last_action_sequence="action_sequence",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        amounts = pay.amounts_for_inputs(
            tables.replace(pay_results=batch_df), balance_inputs
        )
        balance_deltas = (
            pay.with_earnings_action(amounts, tables)
            .where(pay.is_completed())
            .join(balance_feeds(tables.pay_inputs).dropna(), "input_value_id")
            .select(pay.RELATIONSHIP_ID, "balance_name", *columns)
        )
        table.accumulate(
            balance_deltas,
            {"balance_value": F.sum, "last_action_sequence": F.max},
            batch_id,
        )

    return StreamJob(results, table, process_batch)


def year_balances_stream(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    batch_bytes: BatchBytes = BATCH_BYTES,
) -> DataFrame:
    """Stream the payroll results into each payroll relationship's fiscal-year balances."""
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, output, "year-balances")
    results = read_table_stream(tables, "pay_results", batch_bytes)
    return year_balances_job(results, tables, folder / "balances").catch_up()
