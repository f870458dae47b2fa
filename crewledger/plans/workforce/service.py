"""Length of service and retention. Service periods that end before they start are ignored."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lag,
    least,
    lit,
    product,
    row_number,
    sequence,
    when,
    year,
)

from crewledger.functions import alias_columns
from crewledger.functions.dates import days_between_inclusive, full_years
from crewledger.operators.temporal import FROM, TO, to_spans
from crewledger.operators.timelines import merge_spans
from crewledger.plans.staff import LEAVE_DATE
from crewledger.settings import OPEN_END, RUN_DATE
from crewledger.sources.tables import Source, Tables, open_tables


def continuous_service(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each person's continuous service spans and the gap in days before each rehire."""
    periods = _service_spans(open_tables(spark, source)).withColumn("periods", lit(1))
    person_window = Window.partitionBy("person_id").orderBy(FROM)
    return merge_spans(periods, ["person_id"], {"periods": F.sum}).select(
        "person_id",
        *alias_columns(
            spell_number=row_number().over(person_window),
            spell_start=FROM,
            spell_end=TO,
            periods="periods",
            service_days=days_between_inclusive(FROM, least(TO, lit(run_date))),
            break_days=datediff(FROM, lag(TO).over(person_window)) - 1,
        ),
    )


def cohort_retention(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each hire-year cohort's retention rate at every anniversary up to ``run_date``."""
    cohorts = _service_spans(open_tables(spark, source)).groupBy(
        *alias_columns(
            hire_year=year(FROM),
            years_observed=full_years(FROM, lit(run_date)),
            years_stayed=full_years(FROM, least(TO, lit(run_date))),
        )
    )
    retained_count = when(
        col("years_stayed") >= col("years_after"), col("count")
    ).otherwise(0)
    return (
        cohorts.count()
        .where(col("years_observed") > 0)
        .withColumn("years_after", explode(sequence(lit(1), "years_observed")))
        .groupBy("hire_year", "years_after")
        .agg(F.sum("count").alias("observed"), F.sum(retained_count).alias("retained"))
        .withColumn("retention", col("retained") / col("observed"))
    )


def tenure_survival(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for tenure in days.

    People who have not left are right-censored: they count as at risk for their observed tenure.
    """
    tenure_counts = (
        _service_spans(open_tables(spark, source))
        .where(col(FROM) <= run_date)
        .groupBy(
            days_between_inclusive(FROM, least(TO, lit(run_date))).alias("tenure_days")
        )
        .agg(
            count("*").alias("periods"), count_if(col(TO) <= run_date).alias("leavers")
        )
    )
    # Unpartitioned windows are safe: at most one row per day of tenure, regardless of headcount.
    at_risk = F.sum("periods").over(Window.orderBy(desc("tenure_days")))
    conditional_survival = 1 - col("leavers") / col("at_risk")
    survival = product(conditional_survival).over(Window.orderBy("tenure_days"))
    return (
        tenure_counts.withColumn("at_risk", at_risk)
        .where(col("leavers") > 0)
        .select("tenure_days", "at_risk", "leavers", survival.alias("survival"))
    )


def _service_spans(tables: Tables) -> DataFrame:
    periods = tables.service_periods.withColumn(
        LEAVE_DATE, coalesce(LEAVE_DATE, lit(OPEN_END))
    )
    return to_spans(periods, "person_id", start="date_start", end=LEAVE_DATE)
