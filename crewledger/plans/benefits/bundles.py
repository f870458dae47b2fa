"""Frequent itemset mining of benefits that are commonly held together."""

import math
from datetime import date
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, product, size, sort_array

from crewledger.operators.temporal import as_of_snapshot
from crewledger.plans.benefits.catalogue import benefit_baskets
from crewledger.settings import RUN_DATE
from crewledger.sources.tables import Source, open_tables
from crewledger.storage.workspace import materialize


def benefit_bundles(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    min_support: float = 0.02,
    min_holders: int = 3,
) -> DataFrame:
    """Find frequent itemsets of two or more benefit elements using FP-growth.

    ``support`` is the fraction of people with any benefit who hold the itemset. ``lift`` is the
    ratio of that support to the support expected if the elements were chosen independently.
    """
    tables = open_tables(spark, source)
    entries = as_of_snapshot(tables.element_entries, run_date)
    baskets = materialize(benefit_baskets(entries, tables).select("basket"))
    person_count = baskets.count()
    min_count = max(min_holders, math.ceil(Fraction(str(min_support)) * person_count))

    # FP-growth converts minSupport back to a count. Subtract 0.5 to avoid rounding errors.
    support_threshold = min(1.0, (min_count - 0.5) / max(person_count, 1))
    itemsets = (
        FPGrowth(itemsCol="basket", minSupport=support_threshold)
        .fit(baskets)
        .freqItemsets
    )
    bundles = itemsets.where((size("items") > 1) & (col("freq") >= min_count)).select(
        sort_array("items").alias("element_type_ids"),
        col("freq").alias("holders"),
        (col("freq") / person_count).alias("support"),
    )

    element_counts = (
        baskets.select(explode("basket").alias("element")).groupBy("element").count()
    )
    return (
        bundles.withColumn("element", explode("element_type_ids"))
        .join(element_counts, "element")
        .groupBy(*bundles.columns)
        .agg((col("support") / product(col("count") / person_count)).alias("lift"))
    )
