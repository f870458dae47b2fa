"""Test language identification on held-out and edge-case texts."""

import zlib

from crewledger.llm.language import identify_languages, train_language_model
from crewledger.llm.queries import document_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_sample_rows,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
ENGLISH = "the weather was fine and the children were playing in the garden behind their house"
GERMAN = "das wetter war schön und die kinder spielten im garten hinter ihrem haus"


def test_held_out_accuracy(spark, corpus):
    predictions = collect_by_id(document_languages(spark, corpus))
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(corpus, "documents")
    }
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == set(
        held_out_ids
    )
    assert sum(
        predictions[doc_id].lang_pred == labels[doc_id] for doc_id in held_out_ids
    ) >= 0.97 * len(held_out_ids)
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )


def test_edge_case_rows(spark):
    training_rows = [
        (1, ENGLISH, "en"),
        (2, GERMAN, "de"),
        (3, None, "fr"),
        (4, "word", None),
    ]
    model = train_language_model(documents(spark, training_rows, LABELLED_SCHEMA))
    assert list(model.dictionaries) == ["de", "en"]
    rows = [*enumerate(EDGE_CASE_TEXTS[:4]), (5, GERMAN.upper()), (5, GERMAN.upper())]
    rows.append((None, "1234567 " * 200_000 + ENGLISH))
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert [row.language for row in predictions] == ["und"] * 4 + ["de", "de", "en"]
    assert [(row.best_language, row.score) for row in predictions[:4]] == [
        ("und", 0)
    ] * 4


def test_tie_is_rejected_and_best_language_is_most_frequent(spark):
    training_rows = [(1, ENGLISH, "a"), (2, ENGLISH, "b"), (3, ENGLISH, "b")]
    model = train_language_model(documents(spark, training_rows, LABELLED_SCHEMA))
    [row] = identify_languages(documents(spark, [(1, ENGLISH)]), model).collect()
    assert (row.language, row.best_language, row.margin, row.rejected) == (
        "und",
        "b",
        0,
        True,
    )


def test_training_sample_size_is_bounded(spark):
    training_rows = [
        (n, f"{'x' * (n % 90)} {ENGLISH}", f"l{n % 5}") for n in range(1000)
    ]
    model = train_language_model(
        documents(spark, training_rows, LABELLED_SCHEMA), 100, 40, max_excerpts=20
    )
    assert (
        len(model.dictionaries) == 5
        and sum(map(len, model.dictionaries.values())) <= 20 * 41
    )


def test_empty_tables(spark):
    model = train_language_model(documents(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(documents(spark, [(1, ENGLISH)]), model).first().language
        == "und"
    )
    assert identify_languages(documents(spark, []), model).collect() == []
