"""Split batches of texts into words, dictionary-encoded against a shared vocabulary."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from crewledger.llm.arrays import binary_array, lengths_to_offsets

# Word separator bytes. Non-ASCII characters are always part of a word.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


@dataclass(frozen=True)
class Words:
    """The words in a batch, in order. Byte offsets assume a one-byte separator between texts."""

    vocabulary: pa.LargeBinaryArray
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_word: np.ndarray
    first_byte: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first_word)


def split_words(texts: Sequence[bytes], separators: bytes) -> Words:
    """Lowercase ASCII letters and split on ``separators``, which must include a space."""
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    normalized = b" ".join([b"", *texts, b""]).translate(translation_table)
    is_word_byte = np.frombuffer(normalized, np.uint8) != ord(" ")
    bounds = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts, ends = bounds[0::2], bounds[1::2]
    words = binary_array(
        normalized.translate(None, b" "), lengths_to_offsets(ends - starts)
    )
    encoded = words.dictionary_encode()
    byte_offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
    return Words(
        vocabulary=encoded.dictionary,
        codes=encoded.indices.to_numpy(),
        starts=starts,
        ends=ends,
        first_word=np.searchsorted(starts, byte_offsets),
        first_byte=byte_offsets,
    )


def window_counts(word_counts: np.ndarray, width: int) -> np.ndarray:
    """Count sliding windows of ``width`` words per text. Shorter texts have 1, or 0 if empty."""
    return np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
