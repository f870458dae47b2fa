"""Tests for near-duplicate grouping, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from crewledger.llm.clusters import find_clusters
from crewledger.llm.minhash import Similarity
from crewledger.llm.near_duplicates import drop_near_duplicates, near_duplicates
from crewledger.llm.queries import near_duplicate_groups
from crewledger.llm.reference_sql import NEAR_DUPLICATE_GROUPS_SQL
from crewledger.llm.tiles import TileLinker
from tests.llm.support import EDGE_CASE_TEXTS, assert_equals_sql, documents, random_text


def brute_force_groups(texts, width):
    shingles = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles.append({b" ".join(words[start : start + width]) for start in starts})
    group_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    return [
        (n, len(shingles[n]), group_ids[n], group_ids[n] == n)
        for n in range(len(texts))
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.mark.parametrize(
    "width, sizes", [(5, {}), (2, {"block_size": 6, "links_per_task": 9})]
)
def test_matches_brute_force_near_similarity_threshold(many_partitions, width, sizes):
    rng = random.Random(width)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "A  B\n",
        random_text(9, 60_000),
        random_text(9, 55_000),
    ]
    texts += [
        apply_random_edits(random_text(n % 3, 30 * width), rng.randrange(1, 5), rng)
        for n in range(120)
    ]
    chain_words = random_text(7, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    rng.shuffle(texts)
    docs_df = documents(many_partitions, enumerate(texts))
    result_df = near_duplicates(docs_df, Similarity(width), **sizes)
    assert sorted(map(tuple, result_df.collect())) == brute_force_groups(texts, width)


def test_links_at_exact_threshold_and_handles_null_and_duplicate_ids(spark):
    rows = [(1, "a b c d"), (2, "a b c d e"), (3, "p q r"), (4, "p q r s")]
    rows += [(None, "a b c d"), (5, "x y"), (5, "x y"), (6, "x y"), (6, "k"), (7, "k")]
    result_df = near_duplicates(documents(spark, rows), Similarity(shingle_words=1))
    expected = [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (None, None),
        *[(5, 5), (6, 5)] * 2,
        (7, 5),
    ]
    assert Counter(
        (row.doc_id, row.component_id) for row in result_df.collect()
    ) == Counter(expected)
    assert result_df.where("doc_id IS NULL").first().kept


def test_large_group_verification_scales_linearly(spark, monkeypatch):
    rng = random.Random(1)
    tile_row_counts = []
    original_links = TileLinker.links

    def links_spy(linker, tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_links(linker, tiles_df, *args)

    monkeypatch.setattr(TileLinker, "links", links_spy)
    docs_df = documents(
        spark,
        [(n, apply_random_edits(random_text(0, 300), 1, rng)) for n in range(3000)],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and [
        row.doc_id for row in deduped_df.collect()
    ] == [0]
    assert tile_row_counts[0] <= Similarity().bands * 3000 and tile_row_counts[1] == 0


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of tile rows passed to each ``TileLinker.links`` call."""
    counts, original_links = [], TileLinker.links

    def links_spy(linker, tiles_df, *args):
        counts.append(tiles_df.count())
        return original_links(linker, tiles_df, *args)

    monkeypatch.setattr(TileLinker, "links", links_spy)
    return counts


def test_multi_block_group_needs_few_pivot_comparisons_per_document(spark, tile_rows):
    rng = random.Random(2)
    docs_df = documents(
        spark,
        [(n, apply_random_edits(random_text(0, 300), 1, rng)) for n in range(600)],
    )
    result_df = near_duplicates(docs_df, block_size=32)
    assert {row.component_id for row in result_df.collect()} == {0}
    assert sum(tile_rows) <= 3 * 600


def test_prunes_pairs_sharing_only_boilerplate_without_losing_links(spark, tile_rows):
    rng = random.Random(4)
    boilerplate = " ".join(f"common{n}" for n in range(75))
    texts = [
        f"{boilerplate} {' '.join(f'own{n}-{i}' for i in range(25))}"
        for n in range(400)
    ]
    texts += [
        apply_random_edits(texts[n % 5], rng.randrange(3, 8), rng) for n in range(20)
    ]
    similarity = Similarity(shingle_words=2)
    result_df = near_duplicates(
        documents(spark, enumerate(texts)), similarity, block_size=8
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_groups(texts, 2)
    assert tile_rows[1] <= similarity.bands * len(texts) / 2


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_sequential_test_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    similarity, n = Similarity(shingle_words=1), 2000

    def count_candidate_pairs(num_shared, num_unique):
        texts = [
            " ".join(
                f"{side if i < num_unique else ''}{pair}-{i}"
                for i in range(num_unique + num_shared)
            )
            for side in "ab"
            for pair in range(n)
        ]
        sizes, signatures = similarity.sketch([text.encode() for text in texts])
        buckets = similarity.buckets(signatures)
        retained, _ = similarity.survivors(
            signatures, sizes, np.arange(n), np.arange(n, 2 * n)
        )
        return (buckets[:n] == buckets[n:]).any(axis=1)[retained].sum()

    assert count_candidate_pairs(num_shared=80, num_unique=10) == n
    assert count_candidate_pairs(num_shared=50, num_unique=25) == 0


def test_lower_miss_probability_uses_more_bands_and_prunes_less():
    low_recall = Similarity(miss_probability=1e-2)
    high_recall = Similarity(miss_probability=1e-9)
    assert low_recall.bands < high_recall.bands
    assert all(
        a > b for a, b in zip(low_recall.least_matches, high_recall.least_matches)
    )


def test_links_are_clustered_across_tasks(spark):
    ids = random.Random(3).sample(range(300), 300)
    links_df = spark.createDataFrame(
        list(zip(ids, ids[1:])), "doc_id long, other_id long"
    )
    clusters_df = find_clusters(links_df.repartition(8), links_per_task=40)
    assert sorted(map(tuple, clusters_df.collect())) == [(n, 0) for n in range(1, 300)]


def test_query_matches_reference_sql(spark, corpus):
    assert_equals_sql(
        near_duplicate_groups(spark, corpus), corpus, NEAR_DUPLICATE_GROUPS_SQL
    )
