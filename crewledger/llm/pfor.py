"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in blocks of 128. Each block subtracts its minimum and bit-packs the differences
at a width that covers a given percentile of them. Values that need more bits are stored as
exceptions. The block layout, in little-endian 32-bit words, is:

* the minimum;
* one byte each for the bit width, the number of exceptions and the width of their upper bits;
* the low bits of all differences, ``4 * width`` words;
* the exceptions, packed contiguously: a 7-bit position followed by the upper bits.
"""

import numpy as np

from crewledger.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 128

_POSITION_BITS = 7
_HEADER_WORDS = 2
_WORD_DTYPE = np.dtype("<u4")


def encode_blocks(
    values: np.ndarray, percentile: float = 90
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded words and the word count per block. A partial last block is padded."""
    if not len(values):
        return np.zeros(0, _WORD_DTYPE), np.zeros(0, np.int64)
    blocks = (
        np.pad(values, (0, -len(values) % BLOCK_SIZE), "edge")
        .astype(_WORD_DTYPE)
        .reshape(-1, BLOCK_SIZE)
    )
    sorted_blocks = np.sort(blocks, axis=1)
    minima = sorted_blocks[:, 0]
    differences = blocks - minima[:, None]
    n_covered = max(1, int(np.ceil(BLOCK_SIZE * percentile / 100)))
    widths = _bit_lengths(sorted_blocks[:, n_covered - 1] - minima)
    upper_widths = _bit_lengths(sorted_blocks[:, -1] - minima) - widths
    masks = ((1 << widths) - 1).astype(_WORD_DTYPE)[:, None]
    block_ids, positions = np.divmod(np.flatnonzero(differences > masks), BLOCK_SIZE)
    counts = np.bincount(block_ids, minlength=len(blocks))
    sizes = (
        _HEADER_WORDS
        + 4 * widths
        + (counts * (upper_widths + _POSITION_BITS) + 31) // 32
    )
    starts = lengths_to_offsets(sizes)[:-1]

    exceptions = (
        differences[block_ids, positions] >> widths[block_ids] << _POSITION_BITS
        | positions
    )
    bit_offsets, _ = _exception_bits(starts, widths, counts, upper_widths)
    words = _scatter_bits(exceptions, bit_offsets, sizes.sum())
    words[starts] = minima
    words[starts + 1] = widths | counts << 8 | upper_widths << 16
    differences &= masks
    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        words[_packed_word_indices(starts[has_width], width)] = _pack(
            differences[has_width], width
        )
    return words, sizes


def decode_blocks(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the 128-value blocks at the word offsets ``starts`` into one flat array."""
    header = words[starts + 1].astype(np.int64)
    widths = header & 255
    counts = header >> 8 & 255
    upper_widths = header >> 16 & 255
    blocks = np.zeros((len(starts), BLOCK_SIZE), _WORD_DTYPE)
    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        blocks[has_width] = _unpack(
            words[_packed_word_indices(starts[has_width], width)], width
        )
    exceptions = _gather_bits(
        words, *_exception_bits(starts, widths, counts, upper_widths)
    )
    block_ids = np.repeat(np.arange(len(starts)), counts)
    upper_bits = (exceptions >> _POSITION_BITS << widths[block_ids]).astype(_WORD_DTYPE)
    blocks[block_ids, exceptions & BLOCK_SIZE - 1] |= upper_bits
    blocks += words[starts][:, None]
    return blocks.ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _packed_word_indices(starts: np.ndarray, width: int) -> np.ndarray:
    return starts[:, None] + np.arange(_HEADER_WORDS, _HEADER_WORDS + 4 * width)


def _pack(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack blocks, vectorized over groups of 32 values that each fill ``width`` words."""
    columns = np.ascontiguousarray(blocks.reshape(-1, 32).T)
    packed = np.zeros((width, columns.shape[1]), _WORD_DTYPE)
    for index, column in enumerate(columns):
        word, shift = divmod(index * width, 32)
        packed[word] |= column << shift
        if shift + width > 32:
            packed[word + 1] |= column >> (32 - shift)
    return packed.T.reshape(len(blocks), -1)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    packed = np.ascontiguousarray(words.reshape(-1, width).T)
    columns = np.empty((32, packed.shape[1]), _WORD_DTYPE)
    for index in range(32):
        word, shift = divmod(index * width, 32)
        columns[index] = packed[word] >> shift
        if shift + width > 32:
            columns[index] |= packed[word + 1] << (32 - shift)
    columns &= (1 << width) - 1
    return columns.T.reshape(-1, BLOCK_SIZE)


def _exception_bits(
    starts: np.ndarray, widths: np.ndarray, counts: np.ndarray, upper_widths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit offset and bit length of each exception."""
    lengths = np.repeat(upper_widths + _POSITION_BITS, counts)
    base_offsets = np.repeat(32 * (starts + _HEADER_WORDS + 4 * widths), counts)
    return (
        base_offsets + concat_ranges(np.zeros_like(counts), counts) * lengths,
        lengths,
    )


def _scatter_bits(
    fields: np.ndarray, bit_offsets: np.ndarray, n_words: int
) -> np.ndarray:
    """Pack fields into words at ``bit_offsets``. Fields never overlap, so addition acts as OR."""
    fields = fields.astype(np.uint64)
    shifts = (bit_offsets & 63).astype(np.uint64)
    words64 = np.zeros(n_words // 2 + 2, "<u8")
    np.add.at(words64, bit_offsets >> 6, fields << shifts)
    np.add.at(words64, (bit_offsets >> 6) + 1, fields >> 1 >> (63 - shifts))
    return words64.view(_WORD_DTYPE)[:n_words]


def _gather_bits(
    words: np.ndarray, bit_offsets: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    words64 = np.pad(words, (0, 2 + len(words) % 2)).view("<u8")
    shifts = (bit_offsets & 63).astype(np.uint64)
    fields = words64[bit_offsets >> 6] >> shifts | words64[
        (bit_offsets >> 6) + 1
    ] << 1 << (63 - shifts)
    return fields.view(np.int64) & (1 << lengths) - 1
