"""Tests for the pipeline stages on a synthetic corpus. "Grumblefug" is a made-up insult."""

from collections import Counter

import pytest

import corpus_pipeline
from crewledger.llm.queries import read_table
from crewledger.storage.workspace import materialize
from tests.llm.support import documents, random_text

CLEAN, TOXIC = range(300), range(300, 340)
COPY, NEAR_COPY, LEAK, NULL, EMPTY, LONG = range(400, 406)
QUESTION = random_text(-1000, 30)


def write_corpus(spark, corpus_dir, rows):
    tables = {
        "documents": (rows, "doc_id long, text string, source string"),
        "labels": (
            [(n, int(n in TOXIC)) for n in range(0, 340, 2)],
            "doc_id long, toxic int",
        ),
        "benchmark": ([(1, QUESTION)], "item_id long, text string"),
    }
    for name, (table_rows, schema) in tables.items():
        documents(spark, table_rows, schema).write.parquet(
            str(corpus_dir / f"{name}.parquet")
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    texts = {n: random_text(n, 100) for n in CLEAN}
    texts |= {
        n: f"{random_text(n, 50)}. You grumblefug. {random_text(n + 500, 50)}"
        for n in TOXIC
    }
    texts |= {
        COPY: texts[1],
        NEAR_COPY: texts[2].upper() + " more",
        NULL: None,
        EMPTY: "",
    }
    texts |= {
        LEAK: f"{random_text(LEAK, 80)} {QUESTION}",
        LONG: random_text(LONG, 3000),
    }
    rows = [(n, text, "web" if n % 5 or n > 340 else None) for n, text in texts.items()]
    rows += [rows[3], (None, random_text(999, 100), "web")]
    return write_corpus(spark, tmp_path_factory.mktemp("planted"), rows)


def test_each_stage_removes_only_expected_documents(spark, planted):
    docs_df = input_df = read_table(spark, planted, "documents")
    id_counts = [Counter(row.doc_id for row in docs_df.select("doc_id").collect())]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, planted))
        id_counts.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    removed_ids = [
        set(before) - set(after) for before, after in zip(id_counts, id_counts[1:])
    ]
    assert removed_ids[:3] == [set(TOXIC), {COPY, NEAR_COPY}, {LEAK}]
    assert (id_counts[1][3], id_counts[2][3]) == (2, 1)

    small_source_ids = [n for n in CLEAN if n % 5 == 0]
    assert removed_ids[3] > {NULL, EMPTY, None} and not removed_ids[3] & set(
        small_source_ids
    )
    assert max(id_counts[4][n] for n in small_source_ids) == 2
    assert id_counts[5] == id_counts[4]
    assert sorted(corpus_pipeline.run(spark, planted).collect()) == sorted(
        docs_df.collect()
    )


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
