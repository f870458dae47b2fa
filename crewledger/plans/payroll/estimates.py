"""Approximate distinct counts and quantiles using bounded-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    sequence,
    shiftright,
)

from crewledger.functions.dates import month_start
from crewledger.functions.numbers import AMOUNT
from crewledger.plans import pay
from crewledger.sources.tables import Source, Tables, open_tables

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# 2^14 registers: at most 16 KB per sketch, with a standard error below 1%.
_HLL_LG_CONFIG_K = 14
_AMOUNT_SCALE_FACTOR = 10**AMOUNT.scale
# Above this value, doubles can represent only every second integer.
_MAX_EXACT_DOUBLE_INT = 2**53


def monthly_recipients(tables: Tables) -> DataFrame:
    """Count ``results`` and build an HLL ``sketch`` of people per element and period-end month."""
    return (
        pay.paid_amounts(tables)
        .groupBy("element_name", month_start("end_date").alias("pay_month"))
        .agg(
            count("*").alias("results"),
            hll_sketch_agg("person_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def approx_people_paid(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct people paid by element and month, with subtotals and a grand total."""
    return (
        monthly_recipients(open_tables(spark, source))
        .cube("element_name", "pay_month")
        .agg(
            F.sum("results").alias("results"),
            _estimate_distinct_people().alias("people"),
        )
    )


def rolling_recipients(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Estimate distinct recipients over trailing ``months`` from ``monthly_recipients`` sketches."""
    return (
        summaries.withColumn("age", explode(sequence(lit(0), lit(months - 1))))
        .groupBy("element_name", add_months("pay_month", col("age")).alias("pay_month"))
        .agg(
            count("*").cast("int").alias("months_present"),
            _estimate_distinct_people().alias("recipients"),
            F.min("age").alias("newest"),
        )
        .where(col("newest") == 0)
        .drop("newest")
    )


def approx_amount_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 4000
) -> DataFrame:
    """Return the minimum, maximum and approximate quantiles of each element's amounts.

    Every quantile is an actual paid amount, with a relative rank error of at most 1/``accuracy``.
    """
    estimates = percentile_approx(
        _to_double(col("amount")), list(QUANTILES.values()), accuracy
    )
    quantiles = [
        _from_double(col("estimates")[index]).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return (
        pay.paid_amounts(open_tables(spark, source))
        .groupBy("element_name")
        .agg(
            count("*").alias("results"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            estimates.alias("estimates"),
        )
        .select("element_name", "results", "min_amount", *quantiles, "max_amount")
    )


def _estimate_distinct_people() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch"))


def _to_double(amount: Column) -> Column:
    """Encode an amount losslessly, preserving order, because the sketch stores doubles."""
    unscaled = (amount * _AMOUNT_SCALE_FACTOR).cast("long")
    return (unscaled + _excess_over_exact_range(unscaled)).cast("double")


def _from_double(value: Column) -> Column:
    encoded = value.cast("long")
    unscaled = encoded - shiftright(_excess_over_exact_range(encoded), 1)
    return (unscaled.cast("decimal(20,0)") / _AMOUNT_SCALE_FACTOR).cast(AMOUNT)


def _excess_over_exact_range(value: Column) -> Column:
    return value - greatest(
        least(value, lit(_MAX_EXACT_DOUBLE_INT)), lit(-_MAX_EXACT_DOUBLE_INT)
    )
