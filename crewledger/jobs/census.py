"""Jobs that publish the daily census."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crewledger.operators.changes import CHANGE_TYPE, changed_columns, changes_only
from crewledger.plans.census.report import (
    CENSUS_COLUMNS,
    employee_census,
    employee_census_deduped,
)
from crewledger.settings import RUN_DATE, RUN_MONTH_START
from crewledger.sources.tables import Source, open_tables
from crewledger.storage.incremental import KeyedTable
from crewledger.storage.paths import Location
from crewledger.storage.versioned import PartitionedTable
from crewledger.storage.workspace import materialize, resolve_output_folder


def publish_census(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    run_date: date = RUN_DATE,
    employers: Sequence[str] | None = None,
) -> DataFrame:
    """Write the census for the benefits provider, overwriting only the run date's partition."""
    table = PartitionedTable(resolve_output_folder(spark, output, "census"), "run_date")
    census_df = employee_census(spark, source, run_date, employers)
    table.replace(census_df.withColumn("run_date", lit(run_date)), [run_date])
    return table.read([run_date]).drop("run_date")


def upsert_census(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    run_date: date = RUN_MONTH_START,
    employers: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert the census (one row per person) as of ``run_date`` and return the changes.

    A new table is seeded with the previous day's census. Reruns for the same date are idempotent.
    """
    tables = open_tables(spark, source)
    census_df = employee_census_deduped(spark, tables, run_date, employers)
    table = KeyedTable(
        resolve_output_folder(spark, output, "current-census"),
        census_df.schema,
        ["person_id"],
    )
    if not table.exists():
        table.merge(
            employee_census_deduped(spark, tables, run_date - timedelta(1), employers)
        )

    changes_df = materialize(changes_only(census_df, table.read(), table.keys))
    table.apply(changes_df)
    changed_cols = changed_columns(CENSUS_COLUMNS).alias("changed_columns")
    return changes_df.select("person_id", "EmployeeNumber", CHANGE_TYPE, changed_cols)
