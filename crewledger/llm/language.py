"""Compression-based language identification.

Each language has a raw-content zstandard dictionary built from sample text. A text is compressed
once with each dictionary and assigned the language that gives the smallest output.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, substr, when, xxhash64

from crewledger.llm.slices import map_texts, to_utf8_bytes
from crewledger.operators.ranking import top_per_key

UNDETERMINED = "und"

# The margin at which the confidence score reaches 1 - 1/e (about 0.63).
_CONFIDENT_MARGIN = 0.05

# The lowest level that compares multiple candidate matches in the dictionary.
_COMPRESSION_LEVEL = 6

_LETTER = regex.compile(r"\p{L}")
_NON_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))
_PREDICTION_TYPE = pa.struct(
    {
        "best_language": pa.string(),
        "margin": pa.float64(),
        "score": pa.float64(),
        "rejected": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """Raw dictionary content per language, ordered from most to least frequent language."""

    dictionaries: dict[str, bytes]

    def compressed_sizes(self, content: bytes) -> list[int]:
        """Return the compressed size of ``content`` with each dictionary."""
        return [len(compressor.compress(content)) for compressor in self._compressors]

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        return [_get_compressor(content) for content in self.dictionaries.values()]

    def __reduce__(self):
        return LanguageModel, (self.dictionaries,)


def train_language_model(
    training_df: DataFrame,
    excerpts_per_language: int = 128,
    excerpt_chars: int = 1024,
    max_excerpts: int = 32_768,
) -> LanguageModel:
    """Build the dictionaries from a bounded sample of ``(doc_id, text, lang)`` rows.

    Samples ``excerpts_per_language`` texts per language by hash, or fewer if the total would exceed
    ``max_excerpts``, and takes the middle ``excerpt_chars`` characters of each. Rows with no
    language or no letters are ignored, and excerpts are deduplicated.
    """
    counts = training_df.groupBy("lang").count().dropna().collect()
    languages = [
        lang for lang, _ in sorted(counts, key=lambda row: (-row["count"], row.lang))
    ]
    sample_size = max(
        1, min(excerpts_per_language, max_excerpts // max(1, len(languages)))
    )
    start = greatest((length("text") - excerpt_chars) / 2, lit(1)).cast("int")
    excerpt = substr("text", start, lit(excerpt_chars)).alias("excerpt")
    excerpts_df = training_df.select(
        "lang", excerpt, xxhash64("doc_id", "text").alias("lot")
    )
    valid_df = excerpts_df.dropna().where(col("excerpt").rlike(r"\p{L}"))
    sample_df = top_per_key(valid_df, ["lang"], ["lot"], sample_size)
    excerpts_by_language = {language: set() for language in languages}
    for language, text in sample_df.select("lang", to_utf8_bytes("excerpt")).collect():
        excerpts_by_language[language].add(_normalize_text(text))
    return LanguageModel(
        {
            language: b" ".join(sorted(texts))
            for language, texts in excerpts_by_language.items()
            if texts
        }
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_margin: float = 0.02
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``language`` predicted from its full text.

    ``best_language`` gives the smallest compressed size, with ties broken by language frequency.
    ``margin`` is the fraction of bytes saved over the second best, and ``score`` rises from 0 to 1
    with the margin. Below ``min_margin``, ``rejected`` is true and ``language`` is ``und``.

    Both language columns are ``und``, with score 0, if the text is null, empty or has no letters,
    or if the model has no languages. Duplicate rows and null IDs are preserved.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)

    def predict_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [
                _predict_language(broadcast_model.value, text, min_margin)
                for text in texts
            ],
            _PREDICTION_TYPE,
        )

    predictions_df = documents.select(
        "doc_id",
        map_texts(spark, "text", predict_batch, _PREDICTION_TYPE).alias("verdict"),
    )
    prediction = col("verdict")
    language = when(prediction["rejected"], UNDETERMINED).otherwise(
        prediction["best_language"]
    )
    return predictions_df.select("doc_id", language.alias("language"), "verdict.*")


def _predict_language(model: LanguageModel, text: bytes, min_margin: float) -> tuple:
    normalized = _normalize_text(text)
    if not normalized or not model.dictionaries:
        return UNDETERMINED, 0.0, 0.0, True
    sizes = model.compressed_sizes(normalized)
    best_size, *other_sizes = sorted(sizes)
    margin = 1 - best_size / other_sizes[0] if other_sizes else 1.0
    score = -math.expm1(-margin / _CONFIDENT_MARGIN)
    return (
        list(model.dictionaries)[sizes.index(best_size)],
        margin,
        score,
        margin < min_margin,
    )


def _normalize_text(text: bytes) -> bytes:
    """Lowercase and collapse ASCII non-letters to single spaces; return empty if no letters."""
    decoded = text.decode("utf-8", "replace")
    if not _LETTER.search(decoded):
        return b""
    return b" ".join(decoded.lower().encode().translate(_NON_LETTERS_TO_SPACES).split())


def _get_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, dictionary, write_content_size=False
    )
