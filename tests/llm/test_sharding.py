"""Tests that k-d tree sharding matches a recursive reference and produces balanced shards."""

import random
from collections import Counter, defaultdict

import pytest

from crewledger.llm import sharding
from crewledger.llm.queries import document_shards
from crewledger.llm.sharding import assign_shards, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, documents, read_sample_rows

POSITIONED_DOCS_SCHEMA = "doc_id long, text string, x double, y double"


def recursive_shards(rows, first_shard, num_shards, spans):
    if num_shards == 1:
        return {row[0]: first_shard for row in rows}
    axis = max((2, 3), key=lambda axis: width(rows, axis) / spans[axis])
    num_left = num_shards // 2
    cumulative_size = 0
    halves = ([], [])
    split_point = sum(len(row[1]) + 1 for row in rows) * num_left / num_shards
    for row in sorted(rows, key=lambda row: row[axis]):
        halves[cumulative_size + (len(row[1]) + 1) / 2 > split_point].append(row)
        cumulative_size += len(row[1]) + 1
    right_shards = recursive_shards(
        halves[1], first_shard + num_left, num_shards - num_left, spans
    )
    return recursive_shards(halves[0], first_shard, num_left, spans) | right_shards


def width(rows, axis):
    return max(row[axis] for row in rows) - min(row[axis] for row in rows)


def shard_sizes(assignments):
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    slots, sizes = defaultdict(list), Counter()
    for row in assignments:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def test_matches_recursive_splitting_to_target_size(many_partitions, monkeypatch):
    monkeypatch.setattr(sharding, "MAX_BROADCAST_ROWS", 1)
    rng = random.Random(1)
    rows = [
        (n, "x" * rng.randrange(200), rng.random(), 1e6 * rng.random())
        for n in range(1500)
    ]
    target = sum(len(row[1]) + 1 for row in rows) // 7 + 1
    assignments = assign_shards(
        documents(many_partitions, rows, POSITIONED_DOCS_SCHEMA), ["x", "y"], target
    ).collect()
    expected = recursive_shards(
        rows, 0, 7, {axis: width(rows, axis) for axis in (2, 3)}
    )
    assert {row.doc_id: row.shard for row in assignments} == expected
    assert all(abs(size - target) <= 200 for size in shard_sizes(assignments).values())


def test_colocates_small_groups_and_splits_hot_key(spark):
    rows = [
        (n, "hot!" if n % 3 == 0 else f"{n % 1000:04}", 0.0, 0.0) for n in range(6000)
    ]
    assignments = assign_shards(
        documents(spark, rows, POSITIONED_DOCS_SCHEMA), ["x"], shards=4
    ).collect()
    shards_by_text = defaultdict(set)
    for row in assignments:
        shards_by_text[rows[row.doc_id][1]].add(row.shard)
    assert [text for text in shards_by_text if len(shards_by_text[text]) > 1] == [
        "hot!"
    ]
    assert all(abs(size - 7500) <= 20 for size in shard_sizes(assignments).values())


def test_edge_case_rows_are_assigned_slots_and_written(spark, tmp_path):
    coordinates = [None, float("nan"), float("inf"), 1.0]
    rows = [
        (n, text, coordinates[n % 4], None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(20, "x" * 2_000_000, 0.0, None), *[(None, "same", 2.0, None)] * 3]
    docs_df = documents(spark, rows, POSITIONED_DOCS_SCHEMA)
    assignments_df = assign_shards(docs_df, ["x", "y"], shards=3)
    sizes = shard_sizes(assignments_df.collect())
    assert sizes.total() == sum(len((row[1] or "").encode()) + 1 for row in rows)
    assert sizes.keys() <= {0, 1, 2}
    write_shards(docs_df, assignments_df, tmp_path / "shards")
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "document.doc_id", "shard"
    )
    assert Counter(written_df.collect()) == Counter(
        assignments_df.select("doc_id", "shard").collect()
    )


@pytest.mark.parametrize("goal", [{"shards": 2}, {"target_bytes": 10}])
def test_empty_table(spark, goal):
    assert (
        assign_shards(
            documents(spark, [], POSITIONED_DOCS_SCHEMA), ["x"], **goal
        ).collect()
        == []
    )


def test_query_returns_eight_balanced_shards(spark, corpus):
    assignments = document_shards(spark, corpus).collect()
    sizes = shard_sizes(assignments)
    assert sorted(sizes) == list(range(8))
    max_doc_size = max(row.size for row in assignments)
    assert all(abs(size - sizes.total() / 8) <= max_doc_size for size in sizes.values())
    expected = {
        r["doc_id"]: len(r["text"].encode()) + 1
        for r in read_sample_rows(corpus, "documents")
    }
    assert {row.doc_id: row.size for row in assignments} == expected
