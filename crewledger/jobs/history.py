"""Jobs that persist history, snapshot and aggregate tables for downstream queries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, lead, lit
from pyspark.sql.types import BooleanType, StructType

from crewledger.functions.dates import month_start
from crewledger.months import last_day_of_month, month_starts
from crewledger.operators.ranking import greatest_per_key
from crewledger.operators.sizing import collect_partition_values
from crewledger.operators.temporal import START
from crewledger.plans import pay
from crewledger.plans.payroll.estimates import monthly_recipients, rolling_recipients
from crewledger.plans.staff import PLACEMENT_COLUMNS, VERSION_KEY
from crewledger.plans.workforce.history import month_end_snapshots
from crewledger.settings import (
    HISTORY_LOAD_DATES,
    OPEN_END,
    PAYROLL_HISTORY_START,
    RUN_DATE,
)
from crewledger.sources.schemas import DAY, select_schema, make_struct
from crewledger.sources.tables import Source, open_tables
from crewledger.storage.incremental import KeyedTable
from crewledger.storage.paths import Location, StoragePath
from crewledger.storage.versioned import PartitionedTable
from crewledger.storage.workspace import resolve_output_folder

_HISTORY_SCHEMA = StructType(
    [
        *select_schema("assignments", VERSION_KEY),
        *make_struct(valid_to=DAY, is_last=BooleanType()),
        *select_schema("assignments", PLACEMENT_COLUMNS),
    ]
)


def assignment_history(folder: StoragePath) -> KeyedTable:
    """Return the SCD Type 2 table: one row per assignment and start date, no gaps or overlaps."""
    return KeyedTable(folder, _HISTORY_SCHEMA, ["assignment_id", START])


def merge_job_changes(history: KeyedTable, changes: DataFrame) -> None:
    """Upsert a batch of ``assignments`` rows into the history table.

    The merge is idempotent and independent of batch order. The latest change per day is kept, and
    each version is valid until the next one starts, so a backdated row shortens the version it
    falls into. Only the assignments in the batch are read and rewritten.
    """
    columns = [*VERSION_KEY, *PLACEMENT_COLUMNS]
    changed_ids = changes.select("assignment_id").distinct()
    combined = (
        history.read(changed_ids).select(columns).unionByName(changes.select(columns))
    )
    next_start = lead(START).over(Window.partitionBy("assignment_id").orderBy(START))
    versions = greatest_per_key(
        combined, history.keys, ["effective_sequence"]
    ).withColumns(
        {
            "valid_to": coalesce(next_start - 1, lit(OPEN_END)),
            "is_last": next_start.isNull(),
        }
    )
    history.merge(versions, changed_ids)


def merge_assignment_history(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    batch_starts: Sequence[date] = HISTORY_LOAD_DATES,
) -> DataFrame:
    """Merge all assignment changes into the history table, batched by ``creation_date``."""
    assignments = open_tables(spark, source).assignments
    history = assignment_history(
        resolve_output_folder(spark, output, "assignment-history")
    )
    for batch_start in sorted(batch_starts):
        is_earlier = col("creation_date") < lit(batch_start).cast("timestamp_ntz")
        merge_job_changes(history, assignments.where(is_earlier))
        assignments = assignments.where(~is_earlier)
    merge_job_changes(history, assignments)
    return history.read()


def store_month_end_snapshots(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    first_month: date = PAYROLL_HISTORY_START,
    last_month: date = RUN_DATE,
) -> DataFrame:
    """Write month-end assignment and salary snapshots, overwriting only the given months."""
    table = PartitionedTable(
        resolve_output_folder(spark, output, "month-ends"), "month_end"
    )
    month_ends = [
        last_day_of_month(month) for month in month_starts(first_month, last_month)
    ]
    snapshots = month_end_snapshots(spark, source, first_month, last_month)
    table.replace(snapshots.hint("rebalance", "month_end"), month_ends)
    return table.read(month_ends)


def approx_rolling_recipients(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    months: int = 12,
    refresh_from: date | None = None,
) -> DataFrame:
    """Write monthly recipient sketches per pay element and estimate rolling distinct counts.

    If ``refresh_from`` is set, earlier months reuse their stored sketches and are not recomputed.
    """
    tables = open_tables(spark, source)
    pay_month = month_start("end_date")
    if refresh_from is not None:
        tables = pay.prefilter_to_periods(
            tables, pay_month >= refresh_from.replace(day=1)
        )
    periods = pay.earnings_periods(tables).withColumn("pay_month", pay_month)
    sketches = PartitionedTable(
        resolve_output_folder(spark, output, "recipient-sketches"), "pay_month"
    )
    sketches.replace(
        monthly_recipients(tables), collect_partition_values(periods, "pay_month")
    )
    return rolling_recipients(sketches.read(), months)
