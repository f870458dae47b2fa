"""Salted joins for skewed keys.

Adaptive query execution cannot split a skewed join whose other side ends in an aggregate or a
window on the same key. These joins salt the key instead. The other side is replicated only for the
salts that occur with each key, so unskewed keys add little overhead and no list of hot keys is needed.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, lit, pmod, xxhash64

from crewledger.functions import ColumnOrName, alias_columns
from crewledger.operators.joins import null_safe_join

_SALT_COLUMN = "_salt"


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[ColumnOrName],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting ``df`` with a hash of ``salt_by``.

    ``lookup`` should have few rows per key. Null keys never match, but are also salted.
    """
    return salted_lookup_join(
        df, keys, salt_by, lambda keys_df: keys_df.join(lookup, list(keys)), how
    )


def salted_lookup_join(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[ColumnOrName],
    lookup_fn: Callable[[DataFrame], DataFrame],
    how: str = "inner",
) -> DataFrame:
    """Perform a salted join against the distinct keys as enriched by ``lookup_fn``.

    ``lookup_fn`` must preserve all of its input columns.
    """
    salted = _add_salt(df, salt_by)
    keys_df = salted.groupBy(*keys).agg(collect_set(_SALT_COLUMN).alias(_SALT_COLUMN))
    salted_lookup = lookup_fn(keys_df).withColumn(_SALT_COLUMN, explode(_SALT_COLUMN))
    return salted.join(salted_lookup, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    salt_by: Sequence[ColumnOrName],
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window but with multiple tasks per group.

    Null keys form a group. If ``having`` is given, only the groups that satisfy it are returned.
    """
    salted = _add_salt(df, salt_by)
    groups = salted.groupBy(*keys).agg(
        *alias_columns(**aggregates), collect_set(_SALT_COLUMN).alias(_SALT_COLUMN)
    )
    if having is not None:
        groups = groups.where(having)
    salted_groups = groups.withColumn(_SALT_COLUMN, explode(_SALT_COLUMN))
    return null_safe_join(salted, salted_groups, [*keys, _SALT_COLUMN]).drop(
        _SALT_COLUMN
    )


def _add_salt(df: DataFrame, salt_by: Sequence[ColumnOrName]) -> DataFrame:
    salt_count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(_SALT_COLUMN, pmod(xxhash64(*salt_by), lit(salt_count)))
