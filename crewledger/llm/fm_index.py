"""An FM-index over integer symbols (Ferragina and Manzini, 2000) with vectorized queries."""

import numpy as np

from crewledger.llm.arrays import is_run_start, lengths_to_offsets


class BitVector:
    """A packed bit vector with a precomputed rank for each 64-bit word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & mask
        )


class WaveletTree:
    """A symbol sequence that supports rank queries, using one level per bit of the symbol.

    The nodes of a level share one bit vector, with all left children before all right children
    (the wavelet matrix layout of Claude and Navarro, 2012), so a large alphabet needs no pointers.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            bits = symbols & (1 << shift) != 0
            self._levels.append((shift, BitVector(bits)))
            symbols = np.concatenate((symbols.compress(~bits), symbols.compress(bits)))
        leaf_starts = np.flatnonzero(is_run_start(symbols))
        self._leaf_start = np.zeros(alphabet_size, np.int64)
        self._leaf_start[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for shift, level in self._levels:
            positions = self._descend(level, positions, symbols & (1 << shift) != 0)
        return positions - self._leaf_start[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for _, level in self._levels:
            bits = level[positions]
            symbols = symbols * 2 + bits
            positions = self._descend(level, positions, bits)
        return symbols, positions - self._leaf_start[symbols]

    @staticmethod
    def _descend(
        level: BitVector, positions: np.ndarray, is_right_child: np.ndarray
    ) -> np.ndarray:
        ones = level.rank(positions)
        return np.where(is_right_child, level.zeros + ones, positions - ones)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be a unique sentinel.

    Each pass doubles the compared prefix length and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    order, tied = np.arange(size), np.arange(size)
    rank = lengths_to_offsets(np.bincount(symbols))[symbols]
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * size + rank.take(suffixes + prefix_length, mode="clip")
        sort_indices = np.argsort(keys)
        order[tied] = suffixes = suffixes[sort_indices]
        is_group_start = is_run_start(keys[sort_indices])
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied.compress(~(is_group_start & np.append(is_group_start[1:], True)))
        prefix_length *= 2
    return order


class FmIndex:
    """A full-text index. The text must use a dense alphabet from 0 and end in a unique sentinel."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 8):
        suffixes = suffix_array(symbols)
        self._smaller = lengths_to_offsets(np.bincount(symbols))
        self._preceding = WaveletTree(symbols[suffixes - 1], len(self._smaller) - 1)
        sample_mask = suffixes % sample_every == 0
        self._is_sampled = BitVector(sample_mask)
        self._samples = suffixes.compress(sample_mask)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pattern's first suffix array row and match count, using backward search.

        A pattern is a non-empty slice of ``symbols``, where -1 marks a symbol absent from the text.
        Patterns must not contain the sentinel that ends the text.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._smaller[-1])
        unknown_cumsum = lengths_to_offsets(symbols < 0)
        high[unknown_cumsum[starts + lengths] > unknown_cumsum[starts]] = 0
        active, n_matched = np.flatnonzero(high), 0
        while len(active):
            n_matched += 1
            symbol = symbols[starts[active] + lengths[active] - n_matched]
            for bound in (low, high):
                bound[active] = self._smaller[symbol] + self._preceding.rank(
                    symbol, bound[active]
                )
            active = active[
                (low[active] < high[active]) & (lengths[active] > n_matched)
            ]
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF-mapping to the nearest sample."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            found = self._is_sampled[rows]
            positions[pending[found]] = (
                self._samples[self._is_sampled.rank(rows[found])] + steps
            )
            symbols, ranks = self._preceding.symbol_and_rank(rows[~found])
            rows = self._smaller[symbols] + ranks
            pending = pending[~found]
            steps = steps + 1
        return positions
