"""Temperature-based sampling of corpus sources within a token budget.

A source's weight is its share of the tokens raised to an exponent, then normalized. Exponent 1
keeps the natural distribution and 0 makes it uniform. Lowering the exponent increases both the
entropy of the mixture and the number of epochs over the smallest source.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from crewledger.functions import ColumnOrName, as_column
from crewledger.llm.texts import join_by_doc_id
from crewledger.operators.joins import repeat_rows
from crewledger.operators.ordered import running_totals
from crewledger.operators.sizing import MAX_BROADCAST_ROWS
from crewledger.operators.skew import salted_join
from crewledger.storage.workspace import materialize

_BISECTIONS_PER_PASS = 6
_BISECTION_PASSES = 4


@dataclass(frozen=True)
class MixTarget:
    """Constraints on the mixture.

    ``entropy`` is the minimum entropy of the weights, as a fraction of the uniform entropy; weights
    are flattened only enough to reach it. ``max_epochs`` caps how often a source is repeated and
    takes precedence if the two conflict. If only ``max_epochs`` is set, weights are flattened as
    far as it allows. The budget is ``budget_tokens`` if set, else ``budget_share`` of all tokens.
    """

    entropy: float | None = 0.95
    max_epochs: float | None = 4.0
    budget_share: float = 1.0
    budget_tokens: int | None = None


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a data mixture.

    ``sources`` has one row per ``source`` with its ``tokens``, ``weight`` and ``epochs``. ``draws``
    has one row each time a document is sampled: ``doc_id``, ``source``, ``tokens``, the zero-based
    ``epoch``, its ``block``, that block's ``position`` from 0 to 1 in the source's stream, and the
    ``weight``. Sorted by position, any contiguous range of draws approximates the source weights.
    """

    exponent: float
    sources: DataFrame
    draws: DataFrame


def plan_mixture(
    documents: DataFrame,
    token_count: ColumnOrName,
    target: MixTarget = MixTarget(),
    block_tokens: int = 1 << 16,
    seed: int = 0,
) -> Mixture:
    """Compute source weights for ``(doc_id, source)`` rows and sample each source's token quota.

    A source's documents are hashed into blocks of about ``block_tokens``, which are permuted every
    epoch. The block that exhausts the quota is truncated at the nearest document boundary, so each
    source is within half a document of its quota and its documents' draw counts differ by at most
    one.

    A null source is treated as a separate source. Rows with a null ID or no tokens (such as null or
    empty texts) are never sampled. Rows sharing an ID are merged into one document with the sum of
    their tokens and the minimum source. Empty input gives an empty plan with exponent 1.
    """
    counts_df = documents.select(
        "doc_id", "source", as_column(token_count).cast("long").alias("tokens")
    )
    # Wrap the source in a struct to make the join key null-safe.
    join_key = struct(F.min("source").alias("source"))
    doc_tokens_df = materialize(
        counts_df.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(join_key.alias("key"), F.sum("tokens").alias("tokens"))
        .where(col("tokens") > 0)
    )
    totals_df = materialize(
        doc_tokens_df.groupBy("key").agg(F.sum("tokens").alias("total"))
    )
    n_sources, total_tokens = totals_df.select(
        count("*"), zeroifnull(F.sum("total"))
    ).first()
    budget = target.budget_tokens
    if budget is None:
        budget = math.floor(target.budget_share * total_tokens)
    if (
        n_sources
        and target.max_epochs is not None
        and budget > target.max_epochs * total_tokens
    ):
        raise ValueError(
            f"{budget} tokens cannot be drawn in {target.max_epochs} epochs"
        )

    exponent = _choose_exponent(totals_df, n_sources, budget, target)
    raw_weight = F.pow("total", exponent)
    weight = raw_weight / lit(totals_df.select(F.sum(raw_weight)).first()[0])
    quotas_df = totals_df.withColumns(
        {"weight": weight, "quota": F.round(weight * budget).cast("long")}
    )
    if n_sources <= MAX_BROADCAST_ROWS:
        with_quotas_df = doc_tokens_df.join(broadcast(quotas_df), "key")
    else:
        with_quotas_df = salted_join(doc_tokens_df, quotas_df, ["key"], ["doc_id"])
    epochs = col("quota") / col("total")
    sources_df = quotas_df.select(
        "key.source", col("total").alias("tokens"), "weight", epochs.alias("epochs")
    )
    return Mixture(
        exponent, sources_df, _sample_documents(with_quotas_df, block_tokens, seed)
    )


def apply_mixture(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row, with all its columns, once per draw of its document."""
    draw_counts_df = materialize(mixture.draws.groupBy("doc_id").count())
    return repeat_rows(join_by_doc_id(documents, draw_counts_df), "count").select(
        "row.*"
    )


def _choose_exponent(
    totals_df: DataFrame, n_sources: int, budget: int, target: MixTarget
) -> float:
    if n_sources < 2 or (target.entropy is None and target.max_epochs is None):
        return 1.0

    def meets_entropy_target(stats: dict) -> bool:
        return stats["entropy"] >= target.entropy * math.log(n_sources)

    def meets_epoch_limit(stats: dict) -> bool:
        return stats["epochs_per_token"] * budget <= target.max_epochs

    exponent = 0.0
    if target.entropy is not None:
        exponent = _bisect(totals_df, meets_entropy_target, met=0.0, unmet=1.0)
    if target.max_epochs is not None:
        exponent = _bisect(totals_df, meets_epoch_limit, met=1.0, unmet=exponent)
    return exponent


def _bisect(
    totals_df: DataFrame, predicate: Callable[[dict], bool], met: float, unmet: float
) -> float:
    """Find the exponent closest to ``unmet`` that satisfies ``predicate``, given that ``met`` does.

    Each pass over the sources evaluates every midpoint the next few bisection steps could need.
    """
    steps = 2**_BISECTIONS_PER_PASS
    for _ in range(_BISECTION_PASSES):
        grid = [met + (unmet - met) * step / steps for step in range(steps)] + [unmet]
        stats = _compute_mixture_stats(totals_df, grid)
        if predicate(stats[steps]):
            return unmet
        low, high = 0, steps
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if predicate(stats[mid]) else (low, mid)
        met, unmet = grid[low], grid[high]
    return met


def _compute_mixture_stats(
    totals_df: DataFrame, exponents: list[float]
) -> dict[int, dict]:
    """Compute the entropy and the smallest source's epochs per budget token for each exponent."""
    raw_weight = F.pow("total", "exponent")
    grid = posexplode(lit(exponents)).alias("step", "exponent")
    stats_df = (
        totals_df.select("total", grid)
        .groupBy("step")
        .agg(
            (
                log(F.sum(raw_weight))
                - F.sum(raw_weight * log(raw_weight)) / F.sum(raw_weight)
            ).alias("entropy"),
            (F.max(raw_weight / col("total")) / F.sum(raw_weight)).alias(
                "epochs_per_token"
            ),
        )
    )
    return {row.step: row.asDict() for row in stats_df.collect()}


def _sample_documents(
    with_quotas_df: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Sample documents to fill each quota. Rows must have their source's ``total`` and ``quota``."""

    def hash_with_seed(*columns: str) -> Column:
        return xxhash64(lit(seed), *columns)

    quota = col("quota")
    total = col("total")
    tokens = col("tokens")
    with_blocks_df = with_quotas_df.where(quota > 0).withColumn(
        "block", pmod(hash_with_seed("doc_id"), ceil(total / block_tokens))
    )
    doc_order = [hash_with_seed("block", "doc_id"), "doc_id"]
    doc_offsets_df = running_totals(
        with_blocks_df, ["key", "block"], doc_order, {"through": tokens}, split=False
    )
    last_epoch = (ceil(quota / total) - 1).cast("int")
    block_epochs_df = (
        with_blocks_df.groupBy("key", "block", "quota", "total")
        .agg(F.sum(tokens).alias("size"))
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
    )
    block_order = ["epoch", hash_with_seed("key", "epoch", "block"), "block"]
    block_offsets_df = running_totals(
        block_epochs_df, ["key"], block_order, {"end": "size"}
    ).select("key", "block", "epoch", (col("end") - col("size")).alias("before"))
    sampled_df = doc_offsets_df.join(block_offsets_df, ["key", "block"]).where(
        2 * (col("before") + col("through")) - tokens <= 2 * quota
    )
    position = (col("before") / quota).alias("position")
    return sampled_df.select(
        "doc_id", "key.source", "tokens", "epoch", "block", position, "weight"
    )
