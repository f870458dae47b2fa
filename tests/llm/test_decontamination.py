"""Test the FM-index and benchmark decontamination against a brute-force scan."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crewledger.llm.arrays import concat_ranges
from crewledger.llm.decontamination import decontaminate
from crewledger.llm.fm_index import FmIndex, suffix_array
from crewledger.llm.queries import benchmark_contamination
from crewledger.llm.reference_sql import BENCHMARK_CONTAMINATION_SQL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    collect_by_id,
    documents,
    random_text,
)

ITEMS_SCHEMA = "item_id long, text string"
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD_PATTERN.findall((text or "").encode().lower().decode())


def reference_scan(text, items, window_words):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = words(item)
        size = min(window_words, len(item))
        ngrams = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} - {()}
        for start in range(len(doc_words) - size + 1):
            if tuple(doc_words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    remaining_words = [
        word for position, word in enumerate(doc_words) if position not in hit_positions
    ]
    return (
        len(doc_words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        remaining_words,
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 4), max_size=200), st.data())
def test_index_finds_every_occurrence(values, data):
    symbols = np.unique([*values, 0], return_inverse=True)[1]
    text = symbols.tolist()
    assert suffix_array(symbols).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )
    pattern = data.draw(
        st.lists(st.sampled_from([-1, *text[:-1]]), min_size=1, max_size=4)
    )
    index = FmIndex(symbols, sample_every=5)
    rows = concat_ranges(
        *index.search(np.array(pattern), np.array([0]), np.array([len(pattern)]))
    )
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(rows)) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 20}])
def test_matches_reference_scan_across_shard_and_block_sizes(spark, sizes):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, rng.randrange(60), 6) for seed in range(80)),
    ]
    items = [(n, random_text(100 + n, n, 6).upper()) for n in (2, 3, 4, 9, 10, 11)]
    items += [
        (20, None),
        (21, "..."),
        (22, "漢字かな"),
        (22, "ONE"),
        (None, "nul byte"),
    ]
    docs_df = documents(spark, enumerate(texts))
    benchmark_df = documents(spark, items, ITEMS_SCHEMA)
    result = collect_by_id(
        decontaminate(docs_df, benchmark_df, window_words=4, **sizes)
    )
    for doc_id, text in enumerate(texts):
        row = result[doc_id]
        assert (
            row.n_words,
            row.n_hit,
            row["items"],
            words(row.text),
        ) == reference_scan(text, items, 4)
        assert row.n_hit or row.text == text


def test_merges_overlapping_windows_into_one_span_in_long_text(spark):
    passage = random_text(1, 25)
    filler = "é " + random_text(2, 300_000)
    rows = [(1, f"{filler} [{passage}] après"), (2, " ".join(passage.split()[:9]))]
    result = collect_by_id(
        decontaminate(
            documents(spark, rows), documents(spark, [(7, passage)], ITEMS_SCHEMA)
        )
    )
    start = len(filler.encode()) + 2
    assert result[1].spans == [(start, start + len(passage))]
    assert result[1].text == f"{filler} [] après"
    assert result[2].n_hit == 0


def test_windows_do_not_cross_document_boundaries(spark):
    docs_df = documents(spark, [(1, "x a b"), (2, "c d x")]).coalesce(1)
    result = decontaminate(docs_df, documents(spark, [(1, "a b c d")], ITEMS_SCHEMA))
    assert [row.n_hit for row in result.collect()] == [0, 0]


def test_duplicate_rows_null_ids_and_empty_tables(spark):
    docs_df = documents(spark, [(1, "a b"), (1, "a b"), (None, "a b")])
    items = [(5, "b")]
    result = decontaminate(docs_df, documents(spark, items, ITEMS_SCHEMA))
    assert result.select("doc_id", "text").collect() == [
        (1, "a "),
        (1, "a "),
        (None, "a "),
    ]
    assert (
        decontaminate(docs_df, documents(spark, [], ITEMS_SCHEMA))
        .where("n_hit > 0")
        .isEmpty()
    )
    assert (
        decontaminate(
            documents(spark, []), documents(spark, items, ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, corpus):
    result = benchmark_contamination(spark, corpus)
    assert_equals_sql(result, corpus, BENCHMARK_CONTAMINATION_SQL)
    assert not result.where("contaminated").isEmpty()
