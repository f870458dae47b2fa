"""Encode texts with a tokenizer file, caching the token ids of repeated words."""

import json
import os
import re
from array import array
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from crewledger.llm.arrays import binary_array, lengths_to_offsets

# Pre-tokenizer pattern for vocabularies that use end-of-word markers and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Normalizers that can be applied to each piece of a text independently.
_LOWERCASE_NORMALIZER = {"type": "Lowercase"}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_NFC_NORMALIZER = {"type": "NFC"}

# Flags that make special token matching depend on the surrounding text.
_CONTEXT_FLAGS = ("normalized", "single_word", "lstrip", "rstrip")

_ASCII_LETTER, _ASCII_SPACE, _ASCII_SIGN, _ASCII_CONTROL, _NOT_ASCII = range(5)
_BYTE_KINDS = np.full(256, _NOT_ASCII, np.uint8)
_BYTE_KINDS[:128] = _ASCII_CONTROL
_BYTE_KINDS[ord("!") : ord("~") + 1] = _ASCII_SIGN
_BYTE_KINDS[[byte for byte in range(128) if chr(byte).isalpha()]] = _ASCII_LETTER
_BYTE_KINDS[list(b" \t\r\n")] = _ASCII_SPACE

_MAX_CACHED_PIECES = 1_000_000
_MAX_CACHED_PIECE_BYTES = 40


def broadcast_tokenizer(spark: SparkSession, path: str | os.PathLike) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file so executors do not need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class Encoder:
    """Produces a tokenizer's exact ids, without adding special tokens, truncating or padding.

    If the tokenizer config guarantees that pieces of a text are encoded independently, each
    distinct piece is encoded once and cached. Otherwise, texts are encoded without splitting.
    Invalid UTF-8 is decoded as U+FFFD.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(definition)
        self.added_tokens = [
            token["content"].encode() for token in config["added_tokens"]
        ]
        self._normalizers = _get_component_steps(config["normalizer"], "normalizers")
        self._splits = _supports_piecewise_encoding(config)
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        content = b"".join(map(self._folded, texts) if self._splits else texts)
        byte_offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
        is_boundary = (
            _piece_bounds(content) if self._splits else np.zeros(len(content) + 1, bool)
        )
        for token in filter(content.__contains__, self.added_tokens):
            for match in re.finditer(b"(?=%b)" % re.escape(token), content):
                is_boundary[match.start() + 1 : match.start() + len(token)] = False
        is_boundary[byte_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        pieces = binary_array(content, bounds).dictionary_encode()
        piece_ids = self._piece_ids(pieces.dictionary.to_numpy(zero_copy_only=False))
        _, offsets, ids = (
            pa.array(piece_ids, pa.large_binary()).take(pieces.indices).buffers()
        )
        token_offsets = (
            np.frombuffer(offsets, np.int64)[np.searchsorted(bounds, byte_offsets)] // 4
        )
        return np.frombuffer(ids, np.uint32, token_offsets[-1]), np.diff(token_offsets)

    def _folded(self, text: bytes) -> bytes:
        """Apply the ASCII part of normalization up front to improve the cache hit rate."""
        normalized = (
            text.lower() if _LOWERCASE_NORMALIZER in self._normalizers else text
        )
        if _WHITESPACE_NORMALIZER in self._normalizers:
            normalized = normalized.replace(b"\n", b" ")
        # Special tokens are matched before normalization, so this must not create or alter one.
        return (
            text
            if any(t in text or t in normalized for t in self.added_tokens)
            else normalized
        )

    def _piece_ids(self, pieces: np.ndarray) -> list[bytes]:
        if len(self._remembered) > _MAX_CACHED_PIECES:
            self._remembered.clear()
        piece_ids = list(map(self._remembered.get, pieces))
        for index in [index for index, ids in enumerate(piece_ids) if ids is None]:
            piece = pieces[index]
            text = piece.decode("utf-8", "replace")
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            piece_ids[index] = array("I", ids).tobytes()
            if len(piece) <= _MAX_CACHED_PIECE_BYTES:
                self._remembered[piece] = piece_ids[index]
        return piece_ids


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> Encoder:
    """Load the encoder for a broadcast tokenizer, cached across tasks in each worker process."""
    return Encoder(definition)


def _piece_bounds(content: bytes) -> np.ndarray:
    """Return a boolean mask of the byte offsets where a piece starts.

    A piece starts at a non-letter ASCII character after a Latin-1 letter, and at ASCII whitespace
    after a character known not to be whitespace. Neither the word pattern nor the byte-level
    pattern can match across or look past these boundaries, and Unicode composition never combines
    an ASCII character with the preceding character.
    """
    padded = np.frombuffer(b"   " + content, np.uint8)
    kinds = np.frombuffer(padded.tobytes().translate(_BYTE_KINDS), np.uint8)
    candidates = np.flatnonzero(
        (kinds[3:] != _ASCII_LETTER) & (kinds[3:] != _NOT_ASCII)
    )
    prev_kind = kinds[2:][candidates]
    third_last = padded[candidates]
    second_last = padded[1:][candidates]
    last = padded[2:][candidates]
    # Lead byte C3 covers U+00C0-U+00FF, all letters except U+00D7 and U+00F7. Multibyte whitespace starts with C2 or E1-E3.
    after_latin = (
        (second_last == 0xC3) & (last != 0x97) & (last != 0xB7) & (last >> 6 == 2)
    )
    after_non_space = (
        (prev_kind == _NOT_ASCII) & (second_last != 0xC2) & ((third_last - 0xE1) > 2)
    )
    is_space_start = (kinds[3:][candidates] == _ASCII_SPACE) & (
        after_non_space | (prev_kind == _ASCII_SIGN)
    )
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[candidates] = (
        (prev_kind == _ASCII_LETTER) | after_latin | is_space_start
    )
    return is_boundary


def _supports_piecewise_encoding(config: dict) -> bool:
    normalizers = _get_component_steps(config["normalizer"], "normalizers")
    if any(
        step not in (_NFC_NORMALIZER, _WHITESPACE_NORMALIZER, _LOWERCASE_NORMALIZER)
        for step in normalizers
    ):
        return False
    flags = (token[flag] for token in config["added_tokens"] for flag in _CONTEXT_FLAGS)
    if config["model"].get("dropout") or any(flags):
        return False
    match _get_component_steps(config["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return True
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            return pattern == _WORD_PATTERN
    return False


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []
