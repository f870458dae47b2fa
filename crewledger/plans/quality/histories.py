"""Detect duplicates, invalid date ranges, gaps and overlaps in effective-dated tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when, zeroifnull

from crewledger.functions import alias_columns
from crewledger.functions.dates import days_between_inclusive
from crewledger.operators.joins import union_all
from crewledger.operators.sizing import repartition_by_memory
from crewledger.operators.temporal import END, FROM, START, TO
from crewledger.operators.timelines import sum_overlapping_spans
from crewledger.plans.staff import latest_changes
from crewledger.settings import RUN_DATE
from crewledger.sources.tables import Source, open_tables

_ENTITY_KEY = ("source", "entity_id")
_DEFECT_COLUMNS = ("repeated_rows", "bad_rows", "gap_days", "overlap_days")
# Estimated memory used by one full history row while counting duplicates.
_HISTORY_ROW_BYTES = 1500


def history_defects(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Report people and assignments without exactly one history row per day up to ``run_date``.

    A bad row has a null end date or ends before it starts. Gaps and overlaps are measured in days,
    after deduplicating and excluding bad rows.
    """
    tables = open_tables(spark, source)
    home_addresses = tables.addresses.where(col("address_type") == "HOME")
    histories = union_all(
        [
            _deduplicate_with_counts("people", tables.people, "person_id"),
            _deduplicate_with_counts(
                "assignments", latest_changes(tables.assignments), "assignment_id"
            ),
            _deduplicate_with_counts(
                "salaries", tables.salaries, "person_id", "date_from", "date_to"
            ),
            _deduplicate_with_counts("addresses", home_addresses, "person_id"),
        ]
    )
    has_valid_dates = coalesce(col(FROM) <= col(TO), lit(False))
    row_defects = histories.where((col("count") > 1) | ~has_valid_dates).select(
        *_ENTITY_KEY,
        *alias_columns(
            repeated_rows=col("count") - 1, bad_rows=(~has_valid_dates).cast("long")
        )
    )

    def count_days_if(condition: Column) -> Column:
        return when(condition, days_between_inclusive(FROM, least(TO, lit(run_date))))

    depth = col("depth")
    coverage_defects = (
        sum_overlapping_spans(
            histories.where(has_valid_dates), _ENTITY_KEY, {"depth": lit(1)}
        )
        .where(depth != 1)
        .select(
            *_ENTITY_KEY,
            *alias_columns(
                gap_days=count_days_if(depth == 0),
                overlap_days=count_days_if(depth > 1),
            )
        )
    )
    return (
        union_all([row_defects, coverage_defects])
        .groupBy(*_ENTITY_KEY)
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in _DEFECT_COLUMNS])
        .where(greatest(*_DEFECT_COLUMNS) > 0)
    )


def _deduplicate_with_counts(
    table_name: str,
    history: DataFrame,
    id_column: str,
    start: str = START,
    end: str = END,
) -> DataFrame:
    columns = alias_columns(
        source=lit(table_name), entity_id=id_column, **{FROM: start, TO: end}
    )
    repartitioned = repartition_by_memory(
        history, [id_column, start, end], history.count() * _HISTORY_ROW_BYTES
    )
    return repartitioned.groupBy(*history.columns).count().select(*columns, "count")
