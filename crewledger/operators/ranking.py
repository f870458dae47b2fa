"""Top-N and latest-row selection per key.

Spark applies a rank limit both before and after the shuffle, so each task shuffles only its
top-ranked rows, even for a heavily skewed key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from crewledger.functions import ColumnOrName


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col`` if given."""
    row_number_col = rank_col or "_position"
    ranked = df.withColumn(
        row_number_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col(row_number_col) <= limit).drop("_position")


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values."""
    return top_per_key(df, keys, [desc(name) for name in order_by])


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the rows with the greatest non-null ``order_by`` value per key, including ties."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(desc(order_by)))
    ranked = df.where(col(order_by).isNotNull()).withColumn("_rank", rank)
    return ranked.where(col("_rank") == 1).drop("_rank")


def latest_then_filter(
    df: DataFrame, keys: Sequence[str], order_by: str, condition: Column
) -> DataFrame:
    """Select the latest rows per key, then filter by ``condition``, with no fallback to older rows."""
    return latest_per_key(df, keys, order_by).where(condition)
