"""MinHash signatures of word shingles, with sequential Bayesian pruning of candidate pairs.

Signatures store one byte per minimum (b-bit MinHash; Li and König, 2010). Pruning uses
BayesLSH-Lite (Satuluri and Parthasarathy, 2012): compare signatures one batch of bytes at a time,
and drop a pair as soon as it is sufficiently unlikely to meet the similarity threshold. The
remaining candidates still need exact verification.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import xxhash

from crewledger.llm.arrays import binary_array, lengths_to_offsets, concat_ranges
from crewledger.llm.words import WHITE_SPACE, Words, split_words, window_counts

BAND_BYTES = 6

_BATCH_BYTES = 64
_MIN_SIGNATURE_BYTES = 384
_MAX_BANDS = 4096
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate matching criteria and the tolerated false negative probability.

    A text is represented by its set of shingles of ``shingle_words`` words, split on ASCII
    whitespace with A-Z lowercased. A shorter text is a single shingle, and a text with no words has
    none. Two non-empty sets are similar if their Jaccard index is at least ``threshold``.

    ``miss_probability`` bounds both the probability that a pair at the threshold shares no LSH band
    and the posterior probability, summed over all batches, that a pruned pair was similar.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6

    def __post_init__(self):
        in_range = 0 < self.threshold <= 1 and 0 < self.miss_probability < 1
        if self.shingle_words < 1 or not in_range:
            raise ValueError(f"not a usable similarity: {self}")
        if self.bands > _MAX_BANDS:
            raise ValueError(f"a threshold of {self.threshold} is too low for banding")

    @cached_property
    def bands(self) -> int:
        """The minimum number of LSH bands needed to satisfy ``miss_probability``."""
        band_miss_prob = 1 - self.threshold**BAND_BYTES
        return (
            math.ceil(math.log(self.miss_probability, band_miss_prob))
            if band_miss_prob
            else 1
        )

    @cached_property
    def signature_bytes(self) -> int:
        """The signature length in bytes, rounded up to whole batches that cover all bands."""
        n_batches = math.ceil(self.bands * BAND_BYTES / _BATCH_BYTES)
        return max(_MIN_SIGNATURE_BYTES, n_batches * _BATCH_BYTES)

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative byte matches a pair needs after each batch to avoid pruning."""
        sample_sizes = range(_BATCH_BYTES, self.signature_bytes + 1, _BATCH_BYTES)
        # Bytes from different minima still collide with probability 1/256.
        match_rate = self.threshold + (1 - self.threshold) / 256
        return [
            _min_matches(n, match_rate, self.miss_probability / len(sample_sizes))
            for n in sample_sizes
        ]

    def reached(
        self, count: int | np.ndarray, total: int | np.ndarray
    ) -> bool | np.ndarray:
        """Check whether ``count / total`` meets the threshold, using integer arithmetic."""
        return (
            count * self._fraction.denominator >= total * self._fraction.numerator
        ) & (total > 0)

    def sketch(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shingle set size and its MinHash signature as a row of bytes."""
        hashes, counts = self._shingle_hashes(texts)
        offsets = lengths_to_offsets(counts)
        set_sizes = np.array(
            [len(_distinct(chunk)) for chunk in np.split(hashes, offsets[1:-1])]
        )
        values = (hashes >> 32).astype(np.uint32) | 1
        starts = offsets[:-1][counts > 0]
        permuted = np.empty_like(values)
        minima = np.empty((self.signature_bytes, len(starts)), np.uint32)
        for multiplier, row in zip(self._multipliers, minima):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(texts), self.signature_bytes), np.uint8)
        signatures[counts > 0] = _mix64(minima.T.astype(np.uint64)) >> 56
        return set_sizes, signatures

    def hashed_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text."""
        hashes, counts = self._shingle_hashes(texts)
        return list(
            map(
                _distinct,
                np.split(hashes.view(np.int64), lengths_to_offsets(counts)[1:-1]),
            )
        )

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return an LSH bucket key per signature and band, packing the band's index and bytes."""
        keys = np.empty((len(signatures), self.bands, 8), np.uint8)
        keys[:, :, :2] = (
            np.arange(self.bands, dtype="<u2").view(np.uint8).reshape(-1, 2)
        )
        keys[:, :, 2:] = self._banded(signatures)
        return keys.view("<i8")[:, :, 0]

    def is_first_shared(
        self,
        buckets: np.ndarray,
        left_signatures: np.ndarray,
        right_signatures: np.ndarray,
    ) -> np.ndarray:
        """Check whether each bucket is the first one shared by its pair of signatures."""
        band_matches = (
            self._banded(left_signatures) == self._banded(right_signatures)
        ).all(axis=2)
        return band_matches.argmax(axis=1) == buckets & 0xFFFF

    def survivors(
        self,
        signatures: np.ndarray,
        set_sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune candidate pairs and return the remaining pair indices and byte match counts."""
        pair_sizes = set_sizes[left], set_sizes[right]
        active = np.flatnonzero(
            self.reached(np.minimum(*pair_sizes), np.maximum(*pair_sizes))
        )
        matches = np.zeros(len(active), np.int64)
        batches = signatures.reshape(
            len(signatures), len(self.least_matches), _BATCH_BYTES
        )
        for batch_idx, min_matches in enumerate(self.least_matches):
            is_match = (
                batches[left[active], batch_idx] == batches[right[active], batch_idx]
            )
            matches += np.bitwise_count(np.packbits(is_match).view(np.uint64))
            active = active[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return active, matches

    @cached_property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Odd multipliers, each of which permutes the already well-mixed 32-bit hashes."""
        seeds = np.arange(1, self.signature_bytes + 1, dtype=np.uint64) * np.uint64(
            _GOLDEN_GAMMA
        )
        return (_mix64(seeds) >> 32).astype(np.uint32) | 1

    def _banded(self, signatures: np.ndarray) -> np.ndarray:
        return signatures[:, : self.bands * BAND_BYTES].reshape(
            -1, self.bands, BAND_BYTES
        )

    def _shingle_hashes(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, WHITE_SPACE)
        vocabulary = [b"", *words.vocabulary.to_numpy(zero_copy_only=False)]
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        columns, counts = _shingle_words(words, self.shingle_words)
        hashes = np.zeros(counts.sum(), np.uint64)
        for column in columns:
            hashes = _mix64(hashes + word_hashes[column])
        return hashes, counts


class ShingleSets:
    """Exact shingle sets for a batch of texts, dictionary-encoded to rule out hash collisions."""

    def __init__(self, similarity: Similarity, texts: list[bytes]):
        columns, counts = _shingle_words(
            split_words(texts, WHITE_SPACE), similarity.shingle_words
        )
        shingles = np.column_stack(columns)
        offsets = np.arange(len(shingles) + 1) * shingles.itemsize * len(columns)
        encoded = binary_array(shingles.tobytes(), offsets).dictionary_encode()
        ids_per_text = np.split(
            encoded.indices.to_numpy(), lengths_to_offsets(counts)[1:-1]
        )
        self._sets = list(map(_distinct, ids_per_text))
        self._marked = np.zeros(len(encoded.dictionary), bool)
        self._similarity = similarity

    def similar(self, left_idx: int, right_idx: int) -> bool:
        """Check whether the texts at two indices meet the Jaccard similarity threshold."""
        left_set = self._sets[left_idx]
        right_set = self._sets[right_idx]
        self._marked[left_set] = True
        intersection = np.count_nonzero(self._marked[right_set])
        self._marked[left_set] = False
        return self._similarity.reached(
            intersection, len(left_set) + len(right_set) - intersection
        )


def _shingle_words(
    words: Words, shingle_size: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one array of word codes per shingle position, shifted by 1 so that 0 is padding.

    Also returns the number of shingles in each text.
    """
    counts = window_counts(words.counts, shingle_size)
    starts = concat_ranges(words.first_word[:-1], counts)
    text_ends = np.repeat(words.first_word[1:], counts)
    positions = (starts + offset for offset in range(shingle_size))
    return [
        (words.codes.take(pos, mode="clip") + 1) * (pos < text_ends)
        for pos in positions
    ], counts


def _min_matches(n_compared: int, match_rate: float, epsilon: float) -> int:
    """Return the smallest match count for which ``P(rate >= match_rate) >= epsilon``.

    Under a uniform prior the rate has a Beta posterior, whose upper tail after ``m`` matches equals
    the binomial probability of at most ``m`` successes in ``n_compared + 1`` trials.
    """
    if match_rate == 1:
        return n_compared
    trials = n_compared + 1
    log_p = math.log(match_rate)
    log_q = math.log1p(-match_rate)
    tail_probs = accumulate(
        math.exp(math.log(math.comb(trials, m)) + m * log_p + (trials - m) * log_q)
        for m in range(trials)
    )
    return next(
        (matches for matches, prob in enumerate(tail_probs) if prob >= epsilon),
        n_compared,
    )


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate((ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]))
