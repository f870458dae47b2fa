"""Jobs that publish monthly benefit costs.

The output contains two tables partitioned by ``report_month``: ``costs``, and ``quarantine`` for
monetary values that could not be parsed as amounts.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewledger.functions.dates import month_start
from crewledger.months import last_day_of_month, month_starts
from crewledger.plans import pay
from crewledger.plans.benefits.costs import (
    MONTH,
    compute_monthly_costs,
    filter_to_run_months,
)
from crewledger.settings import PAYROLL_HISTORY_START, RUN_DATE
from crewledger.sources.tables import Source, Tables, open_tables
from crewledger.storage.paths import Location, StoragePath
from crewledger.storage.versioned import PartitionedTable
from crewledger.storage.workspace import resolve_output_folder


def publish_benefit_costs(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    run_date: date = RUN_DATE,
    language: str | None = None,
    dedupe: bool = False,
) -> DataFrame:
    """Write the monthly cost per employee and benefit, overwriting only that month's partition."""
    folder = resolve_output_folder(spark, output, "benefit-costs")
    table = PartitionedTable(folder / "costs", MONTH)
    month = run_date.replace(day=1)
    tables = open_tables(spark, source, language=language)
    table.replace(
        _quarantine_and_report_costs(tables, folder, [run_date], dedupe), [month]
    )
    return table.read([month]).drop(MONTH)


def publish_deduped_benefit_costs(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    run_date: date = RUN_DATE,
    language: str | None = None,
) -> DataFrame:
    """Write the monthly benefit costs without double counting from duplicate source rows."""
    return publish_benefit_costs(spark, source, output, run_date, language, dedupe=True)


def backfill_benefit_costs(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    first_month: date = PAYROLL_HISTORY_START,
    last_month: date = RUN_DATE,
    language: str | None = None,
    months_per_pass: int = 12,
) -> DataFrame:
    """Backfill benefit costs for every month not yet fully written, each as of its last day."""
    tables = open_tables(spark, source, language=language)
    folder = resolve_output_folder(spark, output, "benefit-costs")

    def compute_costs(months: Sequence[date]) -> DataFrame:
        month_ends = [last_day_of_month(month) for month in months]
        return _quarantine_and_report_costs(tables, folder, month_ends, dedupe=False)

    months = month_starts(first_month, last_month)
    table = PartitionedTable(folder / "costs", MONTH)
    table.backfill(months, compute_costs, months_per_pass)
    return table.read(months)


def _quarantine_and_report_costs(
    tables: Tables, folder: StoragePath, run_dates: Sequence[date], dedupe: bool
) -> DataFrame:
    """Quarantine malformed amounts and return the cost report for the months of ``run_dates``."""
    tables = filter_to_run_months(tables, run_dates)
    costs_df = compute_monthly_costs(tables, run_dates, dedupe)
    PartitionedTable(folder / "quarantine", MONTH).replace(
        pay.malformed_amounts(tables, month_start(pay.PROCESSING_DATE).alias(MONTH)),
        [run_date.replace(day=1) for run_date in run_dates],
    )
    return costs_df
