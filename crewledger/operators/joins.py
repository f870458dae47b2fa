"""Union helpers and joins that support nullable keys while remaining hash equi-joins."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from crewledger.operators.sizing import MAX_BROADCAST_IDS

# With four bits set per key in a 64-bit word, this gives a false positive rate of about 1%.
_KEYS_PER_WORD = 5


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), key_conditions, how).drop(
        *aliases.values()
    )


def bloom_prefilter(
    rows: DataFrame, keys_df: DataFrame, key: str, count: int
) -> DataFrame:
    """Keep the rows whose key is in ``keys_df``, plus some false positives, without shuffling them.

    Use this before an exact join when there are too many keys to broadcast. ``count`` is the row
    count of ``keys_df``. The Bloom filter's size is capped, so its false positive rate rises once
    it reaches capacity.
    """
    key_hash = xxhash64(key)
    word_index = pmod(
        key_hash, lit(min(count // _KEYS_PER_WORD + 1, MAX_BROADCAST_IDS))
    )
    offsets = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in range(40, 64, 6)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return rows.join(broadcast(bloom_filter), might_contain, "semi")


def expand_wildcard_keys(targets: DataFrame, optional_keys: Sequence[str]) -> DataFrame:
    """Replicate each target for every key pattern that matches it, using null as the wildcard.

    A fact with some null keys can then match its targets through ``null_safe_join``, and targets
    can be counted per pattern before the join. Using ``coalesce`` in the join condition would
    compare every fact with every candidate. Targets with a null in any of the keys are dropped.
    """
    patterns = [
        struct(
            *[
                when(lit(include), col(k)).alias(k)
                for k, include in zip(optional_keys, mask)
            ]
        )
        for mask in product((True, False), repeat=len(optional_keys))
    ]
    other_columns = [name for name in targets.columns if name not in optional_keys]
    return targets.dropna(subset=list(optional_keys)).select(
        *other_columns, inline(array(*patterns))
    )


def repeat_rows(rows: DataFrame, count: str, block: int = 4096) -> DataFrame:
    """Repeat each row by the value of its ``count`` column, then drop that column.

    Counts must be positive. Copies are generated in blocks to bound the array size for large counts.
    """
    block_starts = explode(sequence(lit(0), col(count) - 1, lit(block)))
    block_size = least(col(count) - col("_start"), lit(block)).cast("int")
    return (
        rows.withColumn("_start", block_starts)
        .withColumn("_copy", explode(array_repeat(lit(True), block_size)))
        .drop(count, "_start", "_copy")
    )
