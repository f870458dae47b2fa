"""Exact token counts for documents of any length.

Tokenization uses many times the input size in memory, so long texts are encoded in overlapping
chunks. The chunks are merged at a boundary where both encodings provably match the encoding of the
full text. The overlap is doubled until such a boundary is found.

This is correct because the pre-tokenizer splits text into words from left to right with no
lookbehind, and no token spans two words. Once two chunks start a word at the same character, they
stay aligned until the first chunk runs out of lookahead.
"""

import os
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length

from crewledger.functions import ColumnOrName
from crewledger.llm.slices import map_texts, to_utf8_bytes
from crewledger.llm.tokenizing import Encoder, load_encoder, broadcast_tokenizer

# Number of trailing words in a chunk that may split differently once more text follows, e.g. "'l|l".
_UNSTABLE_BOUNDARY_WORDS = 2


def token_count(
    spark: SparkSession,
    text: ColumnOrName,
    tokenizer_file: str | os.PathLike,
    chunk_chars: int = 32_000,
    overlap_chars: int = 256,
) -> Column:
    """Return a column with the token count of each text, using a ``tokenizers`` file.

    Special tokens are not added, but any that appear literally in the text count as one token each.
    Null and empty texts have 0 tokens. Chunk sizes limit memory use and never affect the count.
    """
    if not 0 < 2 * overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and at most half a chunk")
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_file)

    def count_batch_tokens(texts: list[bytes]) -> pa.Array:
        encoder = load_encoder(tokenizer_broadcast.value)
        is_long = [len(text) > chunk_chars for text in texts]
        _, counts = encoder.encode(
            [b"" if skip else text for text, skip in zip(texts, is_long)]
        )
        for index in np.flatnonzero(is_long):
            content = texts[index].decode("utf-8", "replace")
            counts[index] = sum(
                map(len, encode_in_chunks(encoder, content, chunk_chars, overlap_chars))
            )
        return pa.array(counts)

    return map_texts(spark, text, count_batch_tokens, pa.int64())


def count_tokens(
    documents: DataFrame, tokenizer_file: str | os.PathLike, **chunk_options: int
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row.

    Both counts are 0 for a null text. Duplicate rows and null ids are preserved.
    """
    return documents.select(
        "doc_id",
        length(to_utf8_bytes("text")).cast("long").alias("n_bytes"),
        token_count(
            documents.sparkSession, "text", tokenizer_file, **chunk_options
        ).alias("n_tokens"),
    )


def encode_in_chunks(
    encoder: Encoder, text: str, chunk_chars: int, overlap_chars: int
) -> Iterator[list[int]]:
    """Yield token ids chunk by chunk. Chunks only grow significantly for a very long word."""
    left = _EncodedChunk(encoder, text, 0, chunk_chars)
    next_token = 0
    right_start = left.end - overlap_chars
    overlap = overlap_chars
    while left.end < len(text):
        right = _EncodedChunk(
            encoder, text, right_start, right_start + max(chunk_chars, 2 * overlap)
        )
        if boundary := _find_common_boundary(left, right, next_token):
            yield left.ids[next_token : boundary[0]]
            left, next_token = right, boundary[1]
            right_start = left.end - overlap_chars
            overlap = overlap_chars
        else:
            overlap *= 2
            left = _EncodedChunk(encoder, text, left.start, right_start + overlap)
    yield left.ids[next_token:]


class _EncodedChunk:
    """The encoding of ``text[start:end]``, with the character offsets of its tokens."""

    def __init__(self, encoder: Encoder, text: str, start: int, end: int):
        self.start, self.end = start, end
        self._encoding = encoder.tokenizer.encode(
            text[start:end], add_special_tokens=False
        )
        self.ids = self._encoding.ids
        # A special token may be truncated at the end of the chunk.
        self._trusted_until = end - max(map(len, encoder.added_tokens), default=0)

    def word_starts(self, after: int, until: int) -> dict[int, int]:
        """Map the offset of each stable word starting in this range to its first token index."""
        tokens = range(len(self.ids))
        first, stop = (
            bisect_right(
                tokens, offset - self.start, key=lambda token: self._span(token)[0]
            )
            for offset in (after, min(until, self._trusted_until))
        )
        to_word = self._encoding.token_to_word
        starts = [
            (self.start + self._span(token)[0], token)
            for token in range(max(first, 1), stop)
            if to_word(token) != to_word(token - 1)
            and self._span(token - 1)[1] <= self._span(token)[0]
        ]
        return dict(starts[:-_UNSTABLE_BOUNDARY_WORDS])

    def _span(self, token: int) -> tuple[int, int]:
        return self._encoding.token_to_chars(token)


def _find_common_boundary(
    left: _EncodedChunk, right: _EncodedChunk, next_token: int
) -> tuple[int, int] | None:
    """Find a word both chunks encode identically; return its first token index in each, or None."""
    left_starts, right_starts = (
        chunk.word_starts(right.start, left.end) for chunk in (left, right)
    )
    common = [
        offset
        for offset in left_starts
        if offset in right_starts and left_starts[offset] >= next_token
    ]
    if len(common) < 2:
        return None
    start, end = common[-2:]
    ids_match = (
        left.ids[left_starts[start] : left_starts[end]]
        == right.ids[right_starts[start] : right_starts[end]]
    )
    return (left_starts[start], right_starts[start]) if ids_match else None
