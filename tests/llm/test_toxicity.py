"""Tests for the toxicity model trained on document labels. "Grumblefug" is a made-up insult."""

import zlib

import pytest

from crewledger.llm.queries import document_toxicity
from crewledger.llm.toxicity import (
    ToxicityModel,
    _stratified_sample,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    read_sample_rows,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def make_story(seed, insult=None):
    sentences = [random_text(seed * 10 + n, 8, 300) for n in range(6)]
    if insult:
        sentences[seed % 6] += f" {insult}"
    return ". ".join(sentences) + "."


@pytest.fixture(scope="module")
def model(spark):
    variants = ["grumblefug", "Grumblefugs", "GRUMBLEFUGGER"]
    rows = [
        (n, make_story(n, variants[n % 3] if n % 5 == 0 else None)) for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(310)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (5, 1),
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS[:4], 301), rows[0], (None, "text")]
    return train_toxicity_model(
        documents(spark, rows), documents(spark, labels, LABELS_SCHEMA)
    )


def test_locates_toxic_sentence_at_end_of_long_text(spark, model):
    clean_text = "é. " + random_text(1, 200_000, 300) + ".\n"
    toxic_sentence = "What a grumblefugging day"
    rows = [
        (1, f"{clean_text}{toxic_sentence}! {make_story(2)}"),
        (2, clean_text + make_story(2)),
    ]
    results = collect_by_id(score_toxicity(documents(spark, rows), model))
    assert (results[1].toxic, results[2].toxic, results[2].sentences) == (
        True,
        False,
        [],
    )
    [span] = results[1].sentences
    assert rows[0][1].encode()[span.start : span.end].decode() == toxic_sentence


def test_sentence_scores_combine_by_noisy_or(spark):
    even_odds_model = ToxicityModel(-40.0, {"meh": 40.0})
    rows = [(1, "meh"), (2, "Meh. fine\nmeh!"), (3, "fine")]
    results = score_toxicity(documents(spark, rows), even_odds_model).collect()
    assert [row.score for row in results] == pytest.approx([0.5, 0.75, 0])
    assert [(row.toxic, len(row.sentences)) for row in results] == [
        (False, 1),
        (True, 2),
        (False, 0),
    ]


def test_scores_edge_case_rows(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "grumblefug"), (None, "grumblefug")]
    results = score_toxicity(documents(spark, rows), model).collect()
    assert [row.toxic for row in results] == [False] * len(EDGE_CASE_TEXTS) + [
        True,
        True,
    ]
    assert [row.score for row in results[:3]] == [0, 0, 0]
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, labels):
    docs_df = documents(spark, [(1, "some words"), (2, None), (3, "")])
    model = train_toxicity_model(docs_df, documents(spark, labels, LABELS_SCHEMA))
    assert [row.score for row in score_toxicity(docs_df, model).collect()] == [0, 0, 0]


def test_flags_nothing_when_training_texts_are_empty(spark):
    docs_df = documents(spark, [(1, "some words"), (2, None), (3, "")])
    model = train_toxicity_model(
        docs_df, documents(spark, [(2, 1), (3, 0)], LABELS_SCHEMA)
    )
    assert (
        model.weights == {} and score_toxicity(docs_df, model).where("toxic").isEmpty()
    )


def test_stratified_sample_is_capped_and_reweighted(spark):
    docs_df = documents(
        spark, [(n, "x" * (10 if n % 10 else 100)) for n in range(1000)]
    )
    labels_df = documents(
        spark, [(n, int(n % 10 == 0)) for n in range(1000)], LABELS_SCHEMA
    )
    with _stratified_sample(
        docs_df, labels_df, documents_per_class=30, bytes_per_class=500
    ) as sample:
        assert dict(sample.rows.groupBy("toxic").count().collect()) == {
            False: 30,
            True: 5,
        }
        assert sample.class_weights.tolist() == [900 / 30, 100 / 5]


def test_held_out_precision_and_recall(spark, sample_data):
    results = collect_by_id(document_toxicity(spark, sample_data / "sf0.1"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 3 == 1) for n, row in results.items()
    )
    labels = read_sample_rows(sample_data / "sf0.1", "labels")
    labeled_results = [(label["toxic"], results[label["doc_id"]]) for label in labels]
    pairs = [(toxic, row.predicted) for toxic, row in labeled_results if row.held_out]
    true_positives = pairs.count((1, 1))
    assert true_positives >= 0.9 * (true_positives + pairs.count((0, 1)))
    assert true_positives >= 0.85 * (true_positives + pairs.count((1, 0)))
