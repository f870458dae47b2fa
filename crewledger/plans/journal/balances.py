"""Payroll balances: signed sums of their feed amounts, accumulated in action order.

To keep the shuffle small, each action carries a sparse map of only the balances it feeds. The other
balances are zero-filled after the shuffle, in the task that computes the running totals.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    zeroifnull,
)

from crewledger.functions.dates import fiscal_year
from crewledger.functions.numbers import TOTAL_TYPE, weighted_sum
from crewledger.operators.ordered import running_totals
from crewledger.operators.sizing import (
    broadcast_if_small,
    has_large_group,
    distinct_values_array,
)
from crewledger.plans import pay
from crewledger.plans.pay import ACTION_ID, PERIOD_ID, RELATIONSHIP_ID
from crewledger.sources.tables import Source, Tables, open_tables

# Balance dimension name for each value column: current run, period to date and fiscal year to date.
DIMENSIONS = {"run_value": "_REL_RUN", "ptd_value": "_REL_PTD", "ytd_value": "_REL_YTD"}

# Partition keys for each running total. A period belongs to a single fiscal year, so including the
# year in both keys lets the period-to-date totals reuse the year-to-date shuffle.
_ACCUMULATION_KEYS = {
    "ytd_value": (RELATIONSHIP_ID, "fiscal_year"),
    "ptd_value": (RELATIONSHIP_ID, "fiscal_year", PERIOD_ID),
}


def balance_feeds(pay_inputs: DataFrame) -> DataFrame:
    """Explode each input into one row per balance feed, with ``balance_name`` and ``scale``."""
    return pay_inputs.select("input_value_id", inline("balance_feeds"))


def compute_balances(
    tables: Tables,
    actions: DataFrame,
    names: DataFrame,
    cumulative_cols: Sequence[str] = ("ptd_value",),
) -> DataFrame:
    """Return one row per earnings action and distinct ``balance_name`` in ``names``.

    Each row has the action's ``run_value`` and the running totals in ``cumulative_cols``, which
    must list the longest time span first.
    """
    feeds = balance_feeds(tables.pay_inputs).join(names, "balance_name", "semi")
    run_values = (
        pay.amounts_for_inputs(tables, broadcast_if_small(feeds))
        .groupBy(ACTION_ID, "balance_name")
        .agg(weighted_sum("amount", "scale").alias("run_value"))
    )
    year = fiscal_year("end_date", tables.site.fiscal_year_first_month)
    partition_keys = _ACCUMULATION_KEYS[cumulative_cols[0]]
    is_skewed = has_large_group(
        pay.earnings_actions(tables).withColumn("fiscal_year", year), partition_keys
    )
    df = _with_value_maps(
        actions.withColumn("fiscal_year", year), run_values, "run_value"
    )
    if not is_skewed:
        # Set the partition count explicitly: AQE would size partitions before the zeros are added.
        df = df.repartition(
            int(tables.spark.conf.get("spark.sql.shuffle.partitions")), *partition_keys
        )
    df = _expand_balance_map(df, names, "run_value")
    for col_name in cumulative_cols:
        keys = [*_ACCUMULATION_KEYS[col_name], "balance_name"]
        df = running_totals(
            df, keys, ["action_sequence"], {col_name: "run_value"}, is_skewed
        )
    return df.withColumns(
        {col_name: col(col_name).cast(TOTAL_TYPE) for col_name in cumulative_cols}
    )


def lookup_stored_balances(
    balances: DataFrame, actions: DataFrame, names: DataFrame
) -> DataFrame:
    """Look up only the stored ``ptd_value``, at the same grain as ``compute_balances``."""
    actions_with_maps = _with_value_maps(
        actions, select_stored_dimension(balances, "ptd_value"), "ptd_value"
    )
    return _expand_balance_map(actions_with_maps, names, "ptd_value")


def select_stored_dimension(balances: DataFrame, value: str) -> DataFrame:
    """Sum one of the ``DIMENSIONS`` per action and balance from a ``balance_dimensions`` table."""
    return (
        balances.where(
            (col("dimension") == DIMENSIONS[value]) & isnotnull("balance_name")
        )
        .groupBy(ACTION_ID, "balance_name")
        .agg(F.sum("balance_value").cast(TOTAL_TYPE).alias(value))
    )


def period_to_date_balance(
    spark: SparkSession, source: Source, balances: Sequence[str] | None = None
) -> DataFrame:
    """Return the run and period-to-date values of each balance after each action."""
    action_balances = _compute_all_action_balances(
        open_tables(spark, source), balances, ["ptd_value"]
    )
    return action_balances.select(ACTION_ID, "balance_name", "run_value", "ptd_value")


def balance_dimensions(
    spark: SparkSession, source: Source, balances: Sequence[str] | None = None
) -> DataFrame:
    """Return non-zero balances by action and dimension, with the action's period."""
    action_balances = _compute_all_action_balances(
        open_tables(spark, source), balances, ["ytd_value", "ptd_value"]
    )
    keys = [PERIOD_ID, ACTION_ID, "balance_name"]
    return (
        action_balances.where(greatest(*map(F.abs, DIMENSIONS)) != 0)
        .hint("rebalance", PERIOD_ID)
        .withColumnsRenamed(DIMENSIONS)
        .unpivot(keys, list(DIMENSIONS.values()), "dimension", "balance_value")
        .where(col("balance_value") != 0)
    )


def _compute_all_action_balances(
    tables: Tables, balances: Sequence[str] | None, cumulative_cols: Sequence[str]
) -> DataFrame:
    if balances is None:
        names = balance_feeds(tables.pay_inputs)
    else:
        requested_names = lit(list(balances)).cast("array<string>")
        names = tables.spark.range(1).select(
            explode(requested_names).alias("balance_name")
        )
    return compute_balances(
        tables, pay.earnings_actions(tables), names, cumulative_cols
    )


def _with_value_maps(
    actions: DataFrame, balance_values: DataFrame, value: str
) -> DataFrame:
    value_map = map_from_entries(collect_list(struct("balance_name", value)))
    return actions.join(
        balance_values.groupBy(ACTION_ID).agg(value_map.alias(value)), ACTION_ID, "left"
    )


def _expand_balance_map(actions: DataFrame, names: DataFrame, value: str) -> DataFrame:
    exploded = actions.withColumn(
        "balance_name", explode(distinct_values_array(names, "balance_name"))
    )
    balance_value = try_element_at(value, col("balance_name"))
    return exploded.withColumn(value, zeroifnull(balance_value).cast(TOTAL_TYPE))
