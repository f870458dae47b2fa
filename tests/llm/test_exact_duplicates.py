"""Test tree-merge deduplication against a plain group-by on the text."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from crewledger.llm.exact_duplicates import exact_duplicates
from crewledger.llm.queries import exact_duplicate_groups
from crewledger.llm.reference_sql import EXACT_DUPLICATE_GROUPS_SQL
from tests.llm.support import EDGE_CASE_TEXTS, assert_equals_sql, documents, random_text


@pytest.mark.parametrize(
    "keep, choose, fan_in", [("smallest", min, 2), ("largest", max, 3)]
)
def test_multi_round_merge_matches_group_by(many_partitions, keep, choose, fan_in):
    long_text = random_text(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One",
        "one ",
        long_text,
        long_text,
        long_text + ".",
    ]
    texts += ["hot" if n % 3 == 0 else f"text {n % 700}" for n in range(3000)]
    rows = [(n - 50, text) for n, text in enumerate(texts)]
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    digests = {text: hashlib.sha256(text.encode()).hexdigest() for text in ids_by_text}
    expected = [
        (doc_id, choose(ids), len(ids), doc_id == choose(ids), digests[text])
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    result = exact_duplicates(
        documents(many_partitions, rows), keep, fan_in, rows_per_node=150
    )
    assert sorted(map(tuple, result.collect())) == sorted(expected)


def test_duplicate_rows_and_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (None, "a")]
    result = exact_duplicates(documents(spark, rows)).drop("text_sha256")
    expected = [(1, 1, 3, True)] * 2 + [
        (2, 1, 3, False),
        (2, 2, 1, True),
        (None, None, 1, True),
    ]
    assert Counter(map(tuple, result.collect())) == Counter(expected)


def test_hash_collision_raises(spark, monkeypatch):
    monkeypatch.setattr(
        "crewledger.llm.exact_duplicates._sha256", lambda _: lit(bytes(32))
    )
    assert (
        exact_duplicates(documents(spark, enumerate("ab"))).where("kept").count() == 2
    )
    with pytest.raises(RuntimeError, match="shares its digest"):
        exact_duplicates(documents(spark, enumerate("aabb")))


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, corpus):
    assert_equals_sql(
        exact_duplicate_groups(spark, corpus), corpus, EXACT_DUPLICATE_GROUPS_SQL
    )
