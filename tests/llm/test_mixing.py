"""Tests for temperature sampling weights and draws, checked against their formulas."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length

from crewledger.llm import mixing
from crewledger.llm.mixing import MixTarget, apply_mixture, plan_mixture
from crewledger.llm.queries import source_mixture
from tests.llm.support import documents

SOURCED_DOCS_SCHEMA = "doc_id long, text string, source string"
SOURCES = ["web"] * 16 + ["books"] * 3 + [None]
ROWS = [(n, "x" * (10 + n % 37), SOURCES[n % 20]) for n in range(4000)]
SOURCE_TOTALS = Counter()
for _, row_text, row_source in ROWS:
    SOURCE_TOTALS[row_source] += len(row_text)


def expected_weights(exponent):
    unnormalized = {source: total**exponent for source, total in SOURCE_TOTALS.items()}
    return {
        source: value / sum(unnormalized.values())
        for source, value in unnormalized.items()
    }


def build_mixture_plan(spark, target, rows=ROWS, **options):
    docs_df = documents(spark, rows, SOURCED_DOCS_SCHEMA)
    return plan_mixture(docs_df, length("text"), target, block_tokens=500, **options)


@pytest.fixture(scope="module")
def flattened(spark):
    mixture = build_mixture_plan(spark, MixTarget(entropy=0.9, max_epochs=None))
    return mixture, mixture.draws.collect()


def test_exponent_matches_target_entropy(flattened):
    weights = expected_weights(flattened[0].exponent)
    assert 0.9 <= -sum(w * math.log(w, 3) for w in weights.values()) < 0.9 + 1e-6
    assert dict(
        flattened[0].sources.select("source", "weight").collect()
    ) == pytest.approx(weights)


def test_draws_match_source_weights_and_sample_documents_evenly(flattened):
    mixture, draws = flattened
    draw_counts = Counter(row.doc_id for row in draws)
    for source, weight in expected_weights(mixture.exponent).items():
        drawn_tokens = sum(row.tokens for row in draws if row.source == source)
        assert abs(drawn_tokens - weight * SOURCE_TOTALS.total()) <= 46 / 2 + 1
        counts = [
            draw_counts[doc_id]
            for doc_id, _, doc_source in ROWS
            if doc_source == source
        ]
        assert max(counts) - min(counts) <= 1


def test_epochs_reshuffle_blocks_and_prefix_matches_source_weights(flattened):
    mixture, draws = flattened
    block_orders = defaultdict(dict)
    for row in sorted(draws, key=lambda row: row.position):
        block_orders[row.source, row.epoch][row.block] = None
    assert block_orders[None, 0].keys() == block_orders[None, 1].keys()
    assert list(block_orders[None, 0]) != list(block_orders[None, 1])
    for source, weight in expected_weights(mixture.exponent).items():
        prefix_tokens = sum(
            row.tokens for row in draws if row.source == source and row.position < 0.3
        )
        assert prefix_tokens == pytest.approx(
            0.3 * weight * SOURCE_TOTALS.total(), abs=1000
        )


def test_draws_depend_on_seed_but_not_on_physical_plan(
    many_partitions, flattened, monkeypatch
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_ROWS", 0)
    expected = {(row.doc_id, row.epoch) for row in flattened[1]}
    for seed in (0, 1):
        draws = build_mixture_plan(
            many_partitions, MixTarget(0.9, None), ROWS[::-1], seed=seed
        ).draws.collect()
        assert ({(row.doc_id, row.epoch) for row in draws} == expected) == (seed == 0)


@pytest.mark.parametrize("entropy", [None, 0.99])
def test_max_epochs_takes_precedence_over_entropy(spark, entropy):
    weights = expected_weights(
        build_mixture_plan(spark, MixTarget(entropy, max_epochs=2)).exponent
    )
    assert 2 - 1e-5 < weights[None] * SOURCE_TOTALS.total() / SOURCE_TOTALS[None] <= 2


def test_rejects_budget_exceeding_max_epochs(spark):
    with pytest.raises(ValueError, match="cannot be drawn"):
        build_mixture_plan(spark, MixTarget(max_epochs=2, budget_share=2.5))


def test_upsamples_edge_case_rows_and_preserves_columns(spark):
    rows = [(1, "x" * 900_000, "a"), (2, None, "a"), (3, "", "b"), (None, "x", "a")]
    rows += [(4, "xx", "a"), (4, "xx", "a")]
    docs_df = documents(spark, rows, SOURCED_DOCS_SCHEMA)
    mixed_df = apply_mixture(
        docs_df, build_mixture_plan(spark, MixTarget(budget_share=3), rows)
    )
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 3, 4: 6}


def test_empty_table(spark):
    mixture = build_mixture_plan(spark, MixTarget(), [])
    assert (mixture.exponent, mixture.sources.collect(), mixture.draws.collect()) == (
        1,
        [],
        [],
    )


def test_query_samples_every_source(spark, corpus):
    draws = source_mixture(spark, corpus).collect()
    weights = {row.source: row.weight for row in draws}
    assert len(weights) == 20 and sum(weights.values()) == pytest.approx(1)
