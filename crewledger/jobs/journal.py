"""Jobs that post the payroll journal.

Each job also writes a ``quarantine`` table containing the monetary values in its periods that
could not be parsed as amounts and are therefore missing from the ledger.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.functions.dates import fiscal_year
from crewledger.operators.sizing import collect_partition_values
from crewledger.plans import pay
from crewledger.plans.journal.balances import balance_dimensions
from crewledger.plans.journal.lines import element_lines, filter_to_named_periods
from crewledger.plans.journal.report import build_journal
from crewledger.plans.journal.tie_out import reconcile_journal
from crewledger.settings import JOURNAL_PERIODS, RUN_DATE
from crewledger.sources.formats import CSV_PRESERVING_EMPTY_STRINGS
from crewledger.sources.tables import Source, Tables, open_tables
from crewledger.storage.paths import Location, StoragePath
from crewledger.storage.versioned import PartitionedTable, SnapshotTable
from crewledger.storage.workspace import resolve_output_folder


def post_journal(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    period_names: Sequence[str] = JOURNAL_PERIODS,
    run_date: date = RUN_DATE,
    dedupe: bool = False,
) -> DataFrame:
    """Write the ledger's CSV import file for the given periods, replacing any previous version."""
    folder = resolve_output_folder(spark, output, "journal")
    tables = filter_to_named_periods(open_tables(spark, source), period_names)
    return _post_journal(tables, folder, build_journal(tables, run_date, dedupe))


def post_deduped_journal(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    period_names: Sequence[str] = JOURNAL_PERIODS,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write the ledger's import file with balances deduplicated."""
    return post_journal(spark, source, output, period_names, run_date, dedupe=True)


def publish_element_lines(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    period_names: Sequence[str] = JOURNAL_PERIODS,
) -> DataFrame:
    """Write the detail lines used to trace journal totals back to payroll results."""
    folder = resolve_output_folder(spark, output, "element-lines")
    tables = filter_to_named_periods(open_tables(spark, source), period_names)
    SnapshotTable(folder / "quarantine").replace(pay.malformed_amounts(tables))
    lines = SnapshotTable(folder / "lines")
    lines.replace(element_lines(tables))
    return lines.read()


def post_journal_by_period(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    period_names: Sequence[str] = JOURNAL_PERIODS,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write one import file per given period, leaving other partitions unchanged."""
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, output, "journal")
    table = PartitionedTable(
        folder / "journal", "period_name", CSV_PRESERVING_EMPTY_STRINGS
    )
    table.replace(
        _quarantine_and_build_journal(tables, folder, run_date, period_names),
        period_names,
    )
    return table.read(period_names)


def backfill_journal(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    run_date: date = RUN_DATE,
    repost: Sequence[str] = (),
    names_per_pass: int = 64,
) -> DataFrame:
    """Backfill all incomplete periods of a journal table partitioned by ``period_name``.

    Periods in ``repost`` are rewritten even if complete. Other completed periods are unchanged.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, output, "journal-history")
    build_partitions = partial(_quarantine_and_build_journal, tables, folder, run_date)
    table = PartitionedTable(folder / "journal", "period_name")
    if repost:
        table.replace(build_partitions(repost), repost)
    all_period_names = collect_partition_values(
        pay.earnings_periods(tables), "period_name"
    )
    table.backfill(all_period_names, build_partitions, names_per_pass)
    return table.read()


def close_payroll(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    period_names: Sequence[str] = JOURNAL_PERIODS,
    run_date: date = RUN_DATE,
    balances: str | None = None,
) -> DataFrame:
    """Post the journal from stored balances and reconcile each line against actual payments.

    ``balances`` is the path to a Parquet table like the one ``store_balance_dimensions`` writes,
    and is posted as is. If omitted, the balances are first written to the ``balances`` subfolder
    of the output. The job also writes the ``journal`` and ``reconciliation`` tables.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, output, "payroll-close")
    filtered = filter_to_named_periods(tables, period_names)
    if balances is None:
        balances = folder / "balances"
        years = collect_partition_values(
            filtered.pay_periods.select(_fiscal_year(tables)), "fiscal_year"
        )
        store_balance_dimensions(spark, tables, balances, years)
    balances_df = _read_balances(filtered, balances)
    journal = _post_journal(
        filtered, folder, build_journal(filtered, run_date, balances=balances_df)
    )
    reconciliation = SnapshotTable(folder / "reconciliation")
    reconciliation.replace(reconcile_journal(journal, filtered, balances_df))
    return reconciliation.read()


def store_balance_dimensions(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    fiscal_years: Sequence[int] = (),
) -> DataFrame:
    """Write each pay action's run, period and fiscal-year balances, partitioned by pay period.

    If ``fiscal_years`` is given, only the periods in those years are recomputed.
    """
    tables = open_tables(spark, source)
    if fiscal_years:
        tables = pay.prefilter_to_periods(
            tables, _fiscal_year(tables).isin(*fiscal_years)
        )
    period_ids = collect_partition_values(pay.earnings_periods(tables), pay.PERIOD_ID)
    table = PartitionedTable(
        resolve_output_folder(spark, output, "balances"), pay.PERIOD_ID
    )
    table.replace(balance_dimensions(spark, tables), period_ids)
    return table.read().drop(pay.PERIOD_ID)


def _fiscal_year(tables: Tables) -> Column:
    return fiscal_year("end_date", tables.site.fiscal_year_first_month).alias(
        "fiscal_year"
    )


def _read_balances(tables: Tables, location: Location) -> DataFrame:
    """Read stored balances, filtered to ``tables.pay_periods`` if partitioned by period."""
    table = PartitionedTable(StoragePath(tables.spark, location), pay.PERIOD_ID)
    balances_df = (
        table.read() if table.exists() else tables.spark.read.parquet(str(location))
    )
    if pay.PERIOD_ID not in balances_df.columns:
        return balances_df
    return balances_df.join(tables.pay_periods, pay.PERIOD_ID, "semi")


def _post_journal(tables: Tables, folder: StoragePath, journal: DataFrame) -> DataFrame:
    SnapshotTable(folder / "quarantine").replace(pay.malformed_amounts(tables))
    table = SnapshotTable(folder / "journal", CSV_PRESERVING_EMPTY_STRINGS)
    table.replace(journal)
    return table.read()


def _quarantine_and_build_journal(
    tables: Tables, folder: StoragePath, run_date: date, names: Sequence[str]
) -> DataFrame:
    """Quarantine malformed amounts and return the journal for the given periods."""
    filtered = filter_to_named_periods(tables, names)
    journal = build_journal(filtered, run_date, by=["period_name"])
    quarantine = PartitionedTable(folder / "quarantine", "period_name")
    quarantine.replace(pay.malformed_amounts(filtered, "period_name"), names)
    return journal
