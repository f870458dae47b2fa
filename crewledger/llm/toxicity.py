"""Document- and sentence-level toxicity scoring, trained on document-level labels.

A document is toxic if any of its sentences is. Sentences are scored on word and prefix features;
prefixes let the model generalize to other forms of a word. There is no built-in word list.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    log,
    when,
    xxhash64,
    zeroifnull,
)

from crewledger.functions import ColumnOrName
from crewledger.llm.arrays import is_run_start, lengths_to_offsets, find_parent_indices
from crewledger.llm.noisy_or import (
    Bags,
    hazard_to_probability,
    fit_noisy_or,
    logits_to_hazards,
)
from crewledger.llm.slices import batch_by_size, map_texts, iter_rows, to_utf8_bytes
from crewledger.llm.words import NON_ALPHANUMERIC, split_words
from crewledger.operators.joins import union_all
from crewledger.storage.workspace import materialized
from crewledger.tasks import Batches, map_batches

THRESHOLD = 0.7

_ENDS_SENTENCE = bytes(byte in b".!?\n" for byte in range(256))
_STEM_LENGTHS = (4, 5, 6, 7)
_SENTENCE_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
_TOXICITY_TYPE = pa.struct(
    {"score": pa.float64(), "sentences": pa.list_(_SENTENCE_TYPE)}
)
_FREQUENCY_SCHEMA = pa.schema(
    {"feature": pa.string(), "in_all": pa.int64(), "in_toxic": pa.int64()}
)
_OCCURRENCE_TYPE = pa.struct({"sentence": pa.int32(), "feature": pa.int32()})
_BAG_TYPE = pa.struct(
    {"n_sentences": pa.int64(), "occurrences": pa.list_(_OCCURRENCE_TYPE)}
)
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level log-odds weights for words and word prefixes (marked by a trailing ``*``)."""

    bias: float
    weights: dict[str, float]


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    documents_per_class: int = 10_000,
    bytes_per_class: int = 12 << 20,
    min_g_statistic: float = 4.0,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Fit the model on a bounded sample of the documents with a label ``(doc_id, toxic)``.

    Whole documents are sampled by hash, up to ``documents_per_class`` and ``bytes_per_class`` per
    class, and reweighted to the original class sizes. A feature is selected if it is associated
    with toxic documents and its likelihood-ratio statistic is at least ``min_g_statistic``. Its
    regularization strength is ``penalty`` divided by that statistic.

    Null labels and ids are dropped, and conflicting labels resolve to toxic. If either class has
    no examples, the returned model scores every text as 0.
    """
    with _stratified_sample(
        documents, labels, documents_per_class, bytes_per_class
    ) as sample:
        if not sample.class_weights.all():
            return ToxicityModel(-np.inf, {})
        g_statistics = _select_toxic_features(sample, min_g_statistic)
        penalties = penalty / np.array(list(g_statistics.values()))
        bias, weights = fit_noisy_or(_build_bags(sample, list(g_statistics)), penalties)
    return ToxicityModel(
        bias, {name: w for name, w in zip(g_statistics, weights.tolist()) if w > 0}
    )


def toxicity(
    spark: SparkSession,
    text: ColumnOrName,
    model: ToxicityModel,
    min_sentence_score: float = 0.2,
) -> Column:
    """Return a struct column with each text's overall ``score`` and flagged ``sentences``.

    Sentences scoring at least ``min_sentence_score`` are flagged. If only the overall score reaches
    it, the highest-scoring sentence is flagged. Each sentence has a ``score`` and zero-based UTF-8
    byte offsets ``[start, end)``. Texts that are null, empty or contain no words score 0.
    """
    model_broadcast = spark.sparkContext.broadcast(model)
    return map_texts(
        spark,
        text,
        lambda texts: _score_texts(texts, model_broadcast.value, min_sentence_score),
        _TOXICITY_TYPE,
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score``, flagged ``sentences`` and a ``toxic`` flag for each row.

    Rows are scored independently, so duplicate rows and null ids are preserved.
    """
    toxicity_col = toxicity(documents.sparkSession, "text", model)
    scored_df = documents.select("doc_id", toxicity_col.alias("found")).select(
        "doc_id", "found.*"
    )
    return scored_df.withColumn("toxic", col("score") >= threshold)


class _Sentences:
    """The sentences in a batch of texts, stored as ranges of word indices."""

    def __init__(self, texts: Sequence[bytes]):
        self.words = words = split_words(texts, NON_ALPHANUMERIC)
        terminators = np.flatnonzero(
            np.frombuffer(b"\n".join(texts).translate(_ENDS_SENTENCE), bool)
        )
        bounds = np.concatenate(
            ([0], np.searchsorted(words.starts, terminators), [len(words.codes)])
        )
        self.first_word = bounds[is_run_start(bounds)]
        self.text = find_parent_indices(words.first_word, self.first_word[:-1])

    def features(self) -> list[pa.Array]:
        """Return one array per feature type, with a value or null for each vocabulary word."""
        words = pc.utf8_lower(_decode_utf8(self.words.vocabulary))
        stems = [
            pc.if_else(
                pc.greater_equal(pc.utf8_length(words), length),
                pc.utf8_replace_slice(words, length, 2**31 - 1, "*"),
                None,
            )
            for length in _STEM_LENGTHS
        ]
        return [words, *stems]

    def feature_numbers(self, names: Iterable[str]) -> np.ndarray:
        """Map each value from ``features`` to its index in ``names``, or -1 if absent."""
        names = pa.array(names, pa.string())
        return np.array(
            [pc.index_in(values, names).fill_null(-1) for values in self.features()]
        )


def _decode_utf8(words: pa.Array) -> pa.Array:
    try:
        return words.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([word.decode("utf-8", "replace") for word in words.to_pylist()])


def _score_texts(
    texts: list[bytes], model: ToxicityModel, min_sentence_score: float
) -> pa.Array:
    sentences = _Sentences(texts)
    words = sentences.words
    text_idx = sentences.text
    first_word = sentences.first_word
    weights = np.array([*model.weights.values(), 0.0])
    word_weights = weights[sentences.feature_numbers(model.weights)].sum(axis=0)
    weight_sums = np.add.reduceat(word_weights[words.codes], first_word[:-1])
    hazard = logits_to_hazards(model.bias + weight_sums)
    sentence_scores = hazard_to_probability(hazard)
    text_scores = hazard_to_probability(
        np.bincount(text_idx, hazard, len(texts)).astype(float)
    )
    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, text_idx, sentence_scores)
    thresholds = np.where(
        text_scores >= min_sentence_score,
        np.minimum(max_scores, min_sentence_score),
        np.inf,
    )
    flagged = np.flatnonzero(sentence_scores >= thresholds[text_idx])
    text_offsets = words.first_byte[text_idx[flagged]]
    starts = words.starts[first_word[flagged]]
    ends = words.ends[first_word[flagged + 1] - 1]
    columns = [starts - text_offsets, ends - text_offsets, sentence_scores[flagged]]
    spans = pa.StructArray.from_arrays(columns, type=_SENTENCE_TYPE)
    spans_by_text = _group_by_text(spans, text_idx[flagged], len(texts))
    return pa.StructArray.from_arrays([text_scores, spans_by_text], type=_TOXICITY_TYPE)


@dataclass(frozen=True)
class _TrainingSample:
    """Sampled ``(doc_id, toxic, text)`` rows, with the inverse sampling rate of each class."""

    rows: DataFrame
    class_weights: np.ndarray
    toxic_share_of_text: float


@contextmanager
def _stratified_sample(
    documents: DataFrame,
    labels: DataFrame,
    documents_per_class: int,
    bytes_per_class: int,
) -> Iterator[_TrainingSample]:
    toxic = col("toxic")
    id_hash = xxhash64("doc_id")
    valid_labels = labels.select("doc_id", toxic.cast("boolean")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max(toxic).alias("toxic"))
    class_sizes = np.array(
        valid_labels.select(count_if(~toxic), count_if(toxic)).first()
    )
    sampled_labels = union_all(
        valid_labels.where(toxic == label).orderBy(id_hash).limit(documents_per_class)
        for label in (False, True)
    )
    texts = documents.select("doc_id", to_utf8_bytes("text").alias("text"))
    grouped = texts.join(broadcast(sampled_labels), "doc_id").groupBy("doc_id", "toxic")
    with materialized(grouped.agg(F.max("text").alias("text"))) as candidates:
        selected_ids = []
        counts = np.zeros(2)
        used_bytes = np.zeros(2)
        sizes = candidates.select(
            id_hash, "doc_id", toxic.cast("int"), F.length("text")
        ).collect()
        for _, doc_id, label, size in sorted(sizes):
            if used_bytes[label] + size <= bytes_per_class:
                selected_ids.append(doc_id)
                counts[label] += 1
                used_bytes[label] += size
        ids = pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
        yield _TrainingSample(
            rows=candidates.join(
                broadcast(candidates.sparkSession.createDataFrame(ids)), "doc_id"
            ),
            class_weights=np.divide(
                class_sizes, counts, out=np.zeros(2), where=counts > 0
            ),
            toxic_share_of_text=float((used_bytes[1] + 1) / (used_bytes.sum() + 2)),
        )


def _select_toxic_features(
    sample: _TrainingSample, min_g_statistic: float
) -> dict[str, float]:
    """Return the G statistic of each feature associated with toxic documents, sorted by feature."""
    toxic_share = sample.toxic_share_of_text
    total_count = F.sum("in_all")
    toxic_count = F.sum("in_toxic")
    g_statistic = sum(
        zeroifnull(2 * observed * log(observed / (total_count * expected_share)))
        for observed, expected_share in (
            (toxic_count, toxic_share),
            (total_count - toxic_count, 1 - toxic_share),
        )
    )
    feature_stats = (
        map_batches(sample.rows, _document_frequencies, _FREQUENCY_SCHEMA)
        .groupBy("feature")
        .agg(
            when(toxic_count > total_count * toxic_share, g_statistic).alias("evidence")
        )
    )
    return dict(
        sorted(feature_stats.where(col("evidence") >= min_g_statistic).collect())
    )


def _document_frequencies(batches: Batches) -> Batches:
    for rows in batch_by_size(
        iter_rows(batches), lambda row: len(row["text"]), _SLICE_BYTES
    ):
        sentences = _Sentences([row["text"] for row in rows])
        toxic = np.array([row["toxic"] for row in rows])
        word_to_text = np.repeat(np.arange(len(rows)), sentences.words.counts)
        for values in sentences.features():
            encoded = values.dictionary_encode("encode")
            codes = encoded.indices.to_numpy().astype(np.int64)[sentences.words.codes]
            pairs = np.sort(codes * len(rows) + word_to_text)
            feature_idx, text_idx = np.divmod(pairs[is_run_start(pairs)], len(rows))
            counts = [
                np.bincount(feature_idx),
                np.bincount(feature_idx, toxic[text_idx]).astype(np.int64),
            ]
            yield pa.record_batch(
                [encoded.dictionary, *counts], schema=_FREQUENCY_SCHEMA
            ).drop_null()


def _find_feature_occurrences(texts: list[bytes], features: Sequence[str]) -> pa.Array:
    """Return each text's sentence count and its ``(sentence, feature)`` occurrences."""
    sentences = _Sentences(texts)
    feature_idx = sentences.feature_numbers(features).T[sentences.words.codes]
    word_idx, feature_type = np.nonzero(feature_idx >= 0)
    sentence_idx = find_parent_indices(sentences.first_word, word_idx)
    counts = np.bincount(sentences.text, minlength=len(texts))
    text_idx = sentences.text[sentence_idx]
    columns = [
        (sentence_idx - lengths_to_offsets(counts)[text_idx]).astype(np.int32),
        feature_idx[word_idx, feature_type],
    ]
    occurrences = _group_by_text(
        pa.StructArray.from_arrays(columns, type=_OCCURRENCE_TYPE), text_idx, len(texts)
    )
    return pa.StructArray.from_arrays([counts, occurrences], type=_BAG_TYPE)


def _group_by_text(
    values: pa.Array, text_idx: np.ndarray, n_texts: int
) -> pa.ListArray:
    offsets = np.searchsorted(text_idx, np.arange(n_texts + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _build_bags(sample: _TrainingSample, features: Sequence[str]) -> Bags:
    """Extract feature occurrences on the executors and collect only what training needs."""
    spark = sample.rows.sparkSession
    bag = map_texts(
        spark,
        "text",
        lambda texts: _find_feature_occurrences(texts, features),
        _BAG_TYPE,
    ).alias("bag")
    table = (
        sample.rows.select("doc_id", "toxic", bag).toArrow().sort_by("doc_id").flatten()
    )
    toxic = table["toxic"].to_numpy()
    n_sentences = table["bag.n_sentences"].to_numpy()
    occurrences = table["bag.occurrences"].combine_chunks()
    sentence_idx, feature_idx = (
        column.to_numpy() for column in occurrences.flatten().flatten()
    )
    text_idx = occurrences.value_parent_indices().to_numpy()
    is_new_sentence = is_run_start(text_idx, sentence_idx)
    # Sentences with no features are equivalent, so collapse them into one instance per text.
    n_featureless = n_sentences - np.bincount(
        text_idx[is_new_sentence], minlength=len(toxic)
    )
    weights = sample.class_weights[toxic.astype(int)]
    return Bags(
        labels=toxic,
        weights=weights / weights.mean(),
        bag=np.concatenate((text_idx[is_new_sentence], np.arange(len(toxic)))),
        repeats=np.concatenate((np.ones(is_new_sentence.sum()), n_featureless)),
        instance=np.cumsum(is_new_sentence) - 1,
        feature=feature_idx,
    )
