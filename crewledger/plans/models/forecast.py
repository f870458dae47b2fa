"""Monthly employment cost forecast, for accruals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    median,
    regr_intercept,
    regr_slope,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from crewledger.functions.dates import epoch_month
from crewledger.functions.numbers import TOTAL_TYPE, total
from crewledger.plans import pay
from crewledger.settings import FORECAST_START
from crewledger.sources.tables import Source, open_tables

# Outlier threshold, in median absolute deviations. Excludes one-off months such as bonus runs.
_OUTLIER_DEVIATIONS = 6
_MIN_MONTHS_FOR_TREND = 4


def payroll_cost_forecast(
    spark: SparkSession,
    source: Source,
    first_month: date = FORECAST_START,
    months: int = 3,
) -> DataFrame:
    """Return each element's monthly ``forecast`` and ``actual`` cost, starting at ``first_month``.

    The forecast extrapolates the linear trend of all earlier months, excluding outliers.
    Retroactive pay is excluded from both values.
    """
    month_offset = epoch_month(pay.PROCESSING_DATE) - epoch_month(lit(first_month))
    monthly_costs = (
        pay.paid_amounts(open_tables(spark, source))
        .where(
            pay.is_employment_cost() & ~pay.is_retroactive() & (month_offset < months)
        )
        .groupBy("element_name", month_offset.alias("offset"))
        .agg(total("amount").alias("cost"))
    )
    month_offset = col("offset")
    # Zero-fill any months with no payments after an element's first payment.
    month_range = sequence("first_paid", lit(months - 1))
    series = (
        monthly_costs.groupBy("element_name")
        .agg(
            F.min(month_offset).alias("first_paid"),
            map_from_entries(collect_list(struct(month_offset, "cost"))).alias("costs"),
        )
        .where(col("first_paid") < 0)
        .withColumn("offset", explode(month_range))
        .withColumn(
            "actual", zeroifnull(try_element_at("costs", month_offset)).cast(TOTAL_TYPE)
        )
    )

    # Each element now has one row per month, so the window partitions are small.
    element_window = Window.partitionBy("element_name")
    past_cost = when(month_offset < 0, col("actual").cast("double"))
    deviation = col("deviation")
    inlier_cost = col("usual")
    is_inlier = (
        deviation <= median(deviation).over(element_window) * _OUTLIER_DEVIATIONS
    )
    slope = regr_slope(inlier_cost, month_offset).over(element_window)
    trend = (
        regr_intercept(inlier_cost, month_offset).over(element_window)
        + slope * month_offset
    )
    has_enough_history = (
        count(inlier_cost).over(element_window) >= _MIN_MONTHS_FOR_TREND
    )
    return (
        series.withColumn(
            "deviation", F.abs(past_cost - median(past_cost).over(element_window))
        )
        .withColumn("usual", when(is_inlier, past_cost))
        .withColumn(
            "forecast",
            when(has_enough_history, trend).otherwise(
                avg(inlier_cost).over(element_window)
            ),
        )
        .where(month_offset >= 0)
        .withColumn(
            "pay_month", add_months(lit(first_month.replace(day=1)), month_offset)
        )
        .select("element_name", "pay_month", "actual", "forecast")
    )
