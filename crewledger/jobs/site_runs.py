"""Scheduled job that publishes all feeds for a site."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, zeroifnull
from pyspark.sql.types import DecimalType

from crewledger.functions import ColumnOrName, alias_columns
from crewledger.jobs.benefits import publish_benefit_costs
from crewledger.jobs.census import publish_census
from crewledger.jobs.journal import post_journal_by_period
from crewledger.months import period_name
from crewledger.operators.joins import union_all
from crewledger.settings import LAST_MONTH_END
from crewledger.sites import IRELAND
from crewledger.sources.tables import Source, open_tables
from crewledger.storage.paths import Location
from crewledger.storage.workspace import resolve_output_folder

_CONTROL_TOTAL_TYPE = DecimalType(28, 2)
_JOURNAL_SECTION_COLUMNS = (
    "External_Id",
    "Subsidiary",
    "Currency",
    "Line_Memo",
    "Header_Memo",
)


def run_site(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    run_date: date | None = None,
    period_names: Sequence[str] | None = None,
) -> DataFrame:
    """Publish a site's census, benefit costs and journal, and return their control totals.

    ``run_date`` defaults to today, and ``period_names`` to the period for the run date's month.
    Feeds are written to a subfolder named after the site, overwriting only this run's date, month
    and period partitions. Nothing is published unless every source table passes schema validation.
    """
    tables = open_tables(spark, source)
    run_date = run_date or date.today()
    tables.open_all()
    folder = resolve_output_folder(spark, output, "site-run") / tables.site.name
    census = publish_census(spark, tables, folder / "census", run_date)
    costs = publish_benefit_costs(spark, tables, folder / "benefits", run_date)
    periods = period_names or [period_name(run_date)]
    journal = post_journal_by_period(
        spark, tables, folder / "ledger", periods, run_date
    )
    return union_all(
        [
            _control_totals(census, "census", "CountryIdentifier", ["FTESalary"]),
            _control_totals(costs, "benefits", "ItemExternalID", ["EmployeeCost"]),
            _control_totals(
                journal,
                "journal",
                concat_ws("|", *_JOURNAL_SECTION_COLUMNS),
                ["Debit", "Credit"],
            ),
        ]
    )


def run_irish_month_end(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    month_end: date = LAST_MONTH_END,
) -> DataFrame:
    """Publish all feeds with the Irish site's settings, by default as of last month end."""
    return run_site(
        spark, open_tables(spark, source).for_site(IRELAND), output, month_end
    )


def _control_totals(
    feed_df: DataFrame, feed: str, section: ColumnOrName, measures: Sequence[str]
) -> DataFrame:
    totals = [
        zeroifnull(F.sum(col(name).cast(_CONTROL_TOTAL_TYPE)))
        .cast(_CONTROL_TOTAL_TYPE)
        .alias(name)
        for name in measures
    ]
    return (
        feed_df.groupBy(*alias_columns(section=section))
        .agg(count("*").alias("records"), *totals)
        .unpivot(["section", "records"], list(measures), "measure", "total")
        .select(lit(feed).alias("feed"), "section", "measure", "records", "total")
    )
