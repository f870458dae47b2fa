"""Payment selection for audit: largest amounts, monetary-unit samples and outliers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit

from crewledger.functions.numbers import TOTAL_TYPE
from crewledger.operators.ordered import exact_medians, running_totals, value_positions
from crewledger.operators.ranking import top_per_key
from crewledger.operators.skew import salted_join
from crewledger.plans import pay
from crewledger.plans.pay import RESULT_KEY
from crewledger.sources.tables import Source, open_tables
from crewledger.storage.workspace import materialize


def largest_payments(spark: SparkSession, source: Source, count: int = 10) -> DataFrame:
    """Return the top ``count`` paid amounts per element by absolute value."""
    amounts = pay.paid_amounts(open_tables(spark, source)).select(
        *RESULT_KEY, "element_type_id", "person_id", "period_name", "amount"
    )
    rank_order = [F.abs("amount").desc(), *RESULT_KEY]
    ranked = top_per_key(amounts, ["element_type_id"], rank_order, count, "size_rank")
    return ranked.withColumn("size_rank", col("size_rank").cast("long"))


def audit_sample(
    spark: SparkSession,
    source: Source,
    interval: int = 50_000,
    first_point: int = 25_000,
) -> DataFrame:
    """Draw a monetary-unit sample of earnings, with probability proportional to size.

    Absolute amounts are accumulated per period name. A row is selected if its cumulative range
    contains ``first_point`` or a point every ``interval`` after it. The sample is deterministic.
    """
    if not 0 < first_point <= interval:
        raise ValueError("first_point must lie within the first interval")

    def count_sample_points(upper_bound: Column) -> Column:
        return call_function(
            "div", upper_bound + (interval - first_point), lit(interval)
        )

    earnings = pay.paid_amounts(open_tables(spark, source)).where(pay.is_earning())
    with_cumulative = running_totals(
        earnings.select(*RESULT_KEY, "period_name", "person_id", "amount"),
        ["period_name"],
        RESULT_KEY,
        {"cumulative": F.abs("amount")},
    )
    cumulative = col("cumulative").cast(TOTAL_TYPE)
    hits = count_sample_points(cumulative) - count_sample_points(
        cumulative - F.abs("amount")
    )
    return with_cumulative.withColumns({"cumulative": cumulative, "hits": hits}).where(
        col("hits") > 0
    )


def pay_outliers(
    spark: SparkSession, source: Source, max_spreads: int = 10, min_group_size: int = 20
) -> DataFrame:
    """Find amounts more than ``max_spreads`` median absolute deviations (MADs) from the median.

    The median and MAD are computed exactly per payroll and element. Groups are skipped if they are
    smaller than ``min_group_size`` or their MAD is zero (most amounts are equal).
    """
    group_keys = ["payroll_id", "element_type_id"]
    paid = pay.paid_amounts(open_tables(spark, source))
    amounts = materialize(paid.select(*RESULT_KEY, *group_keys, "amount"))
    deviation = col("amount") - col("median_amount")

    value_counts = value_positions(
        amounts.groupBy(*group_keys, "amount").count(), group_keys, "amount"
    )
    medians = exact_medians(value_counts, group_keys, "amount").where(
        col("size") >= min_group_size
    )
    mad_keys = [*group_keys, "median_amount"]
    abs_deviations = (
        salted_join(
            value_counts,
            medians.withColumnRenamed("median", "median_amount"),
            group_keys,
            ["amount"],
        )
        .groupBy(*mad_keys, F.abs(deviation).alias("distance"))
        .agg(F.sum("count").alias("count"))
    )
    mads = exact_medians(
        value_positions(abs_deviations, mad_keys, "distance"), mad_keys, "distance"
    )
    # Materialize so Spark knows the size and broadcasts the stats instead of shuffling the amounts.
    group_stats = materialize(
        mads.where(col("median") > 0).withColumnRenamed("median", "spread")
    )

    mad = col("spread")
    return (
        amounts.join(group_stats, group_keys)
        .where(F.abs(deviation) > mad * max_spreads)
        .select(
            *amounts.columns,
            col("median_amount").cast("double"),
            mad.cast("double"),
            (deviation.cast("double") / mad.cast("double")).alias("score"),
        )
    )
