"""Benchmark decontamination using one FM-index per corpus shard.

The corpus is read once and never shuffled. Each task splits its texts into shards, builds a
word-level index per shard, and searches it for every benchmark window (word n-gram). The benchmark
is stored in the shared folder in size-bounded blocks, so neither the corpus nor the benchmark has
to fit in memory.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    length,
    lit,
    size,
    substr,
    when,
    zip_with,
)

from crewledger.functions import ColumnOrName, as_column
from crewledger.llm.arrays import lengths_to_offsets, find_parent_indices, concat_ranges
from crewledger.llm.fm_index import FmIndex
from crewledger.llm.slices import batch_by_size, map_texts, iter_rows, to_utf8_bytes
from crewledger.llm.words import NON_ALPHANUMERIC, Words, split_words, window_counts
from crewledger.storage import files
from crewledger.storage.paths import TemporaryFolder
from crewledger.storage.workspace import get_shared_folder
from crewledger.tasks import Batches, map_batches

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "items": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def benchmark_overlap(
    text: ColumnOrName,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 4 << 20,
) -> Column:
    """Return a struct column describing a text's overlap with benchmark items ``(item_id, text)``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window_words`` consecutive words of an item, or the entire item if it is shorter. A word
    in the text is a hit if it falls inside a window match. The struct contains ``n_words``,
    ``n_hit``, ``items`` (the sorted IDs of the matched items, as strings) and ``spans`` (the
    zero-based UTF-8 byte range ``[start, end)`` of each run of hits).

    Null or empty texts and items have no words, and an empty benchmark matches nothing. Texts
    longer than ``shard_bytes`` are indexed without splitting. Duplicate item IDs are listed once;
    items with a null ID produce hits but are not listed.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    block_paths = _store_blocks(benchmark, block_bytes)

    def search_shard(texts: list[bytes]) -> pa.Array:
        return _IndexedShard(texts).overlap(
            _load_windows(path, window_words) for path in block_paths
        )

    return map_texts(
        benchmark.sparkSession, text, search_shard, _OVERLAP_TYPE, shard_bytes
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return ``doc_id``, the ``benchmark_overlap`` fields and ``text`` with matched spans removed.

    Rows are processed independently, so duplicate rows and null IDs are preserved. Texts with no
    matches, including null texts, are unchanged.
    """
    overlap = benchmark_overlap("text", benchmark, **options)
    overlap_df = documents.select("doc_id", "text", overlap.alias("overlap"))
    return overlap_df.select(
        "doc_id", "overlap.*", remove_spans("text", "overlap.spans").alias("text")
    )


def remove_spans(text: ColumnOrName, spans: ColumnOrName) -> Column:
    """Remove byte spans from a text. The spans must be sorted and non-overlapping."""
    text_bytes = to_utf8_bytes(text)
    spans = as_column(spans)
    segment_starts = concat(array(lit(0)), spans["end"])
    segment_ends = concat(spans["start"], array(length(text_bytes)))
    segments = zip_with(
        segment_starts,
        segment_ends,
        lambda a, b: substr(text_bytes, a + 1, b - a).cast("string"),
    )
    return when(size(spans) > 0, array_join(segments, "")).otherwise(as_column(text))


def _store_blocks(benchmark: DataFrame, block_bytes: int) -> list[str]:
    spark = benchmark.sparkSession
    folder = files.create_output_folder(
        spark, TemporaryFolder(get_shared_folder(spark))
    )
    items_df = benchmark.select(
        col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    )
    write_partition = partial(_write_blocks, folder, block_bytes)
    paths_df = map_batches(items_df, write_partition, pa.schema({"block": pa.string()}))
    return [row.block for row in paths_df.collect()]


def _write_blocks(folder: str, block_bytes: int, batches: Batches) -> Batches:
    blocks = batch_by_size(
        iter_rows(batches), lambda item: len(item["text"]) + 1, block_bytes
    )
    for items, file_name in zip(blocks, files.task_file_names(".parquet")):
        with files.created(f"{folder}/{file_name}") as stream:
            pq.write_table(pa.Table.from_pylist(items), stream)
        yield pa.record_batch({"block": [f"{folder}/{file_name}"]})


@dataclass(frozen=True)
class _BenchmarkWindows:
    """The windows of one block of benchmark items, stored as ranges into ``words``."""

    item_ids: list[str | None]
    words: Words
    item: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


@lru_cache(maxsize=4)
def _load_windows(block: str, window_words: int) -> _BenchmarkWindows:
    with files.open_input_file(block) as stream:
        items = pq.ParquetFile(stream).read(use_threads=False).to_pydict()
    words = split_words(items["text"], NON_ALPHANUMERIC)
    counts = window_counts(words.counts, window_words)
    item_indices = np.repeat(np.arange(len(counts)), counts)
    lengths = np.minimum(words.counts, window_words)[item_indices]
    return _BenchmarkWindows(
        items["item_id"],
        words,
        item_indices,
        concat_ranges(words.first_word[:-1], counts),
        lengths,
    )


class _IndexedShard:
    """An FM-index over concatenated texts, each terminated by a unique sentinel symbol."""

    def __init__(self, texts: Sequence[bytes]):
        self._size = len(texts)
        self._words = words = split_words(texts, NON_ALPHANUMERIC)
        self._first_symbol = words.first_word + np.arange(self._size + 1)
        symbols = np.insert(
            words.codes + self._size, words.first_word[1:], np.arange(self._size)
        )
        self._index = FmIndex(symbols)

    def overlap(self, blocks: Iterable[_BenchmarkWindows]) -> pa.StructArray:
        """Compute each text's overlap with the windows of all benchmark blocks."""
        match_ends = np.zeros(self._first_symbol[-1], np.int64)
        matched_ids = [set() for _ in range(self._size)]
        for windows in blocks:
            self._search(windows, match_ends, matched_ids)
        hit_mask = np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
        n_hit = np.add.reduceat(hit_mask, self._first_symbol[:-1], dtype=np.int64)
        sorted_ids = pa.array(
            [sorted(ids - {None}) for ids in matched_ids], pa.list_(pa.string())
        )
        columns = [self._words.counts, n_hit, sorted_ids, self._spans(hit_mask)]
        return pa.StructArray.from_arrays(columns, fields=list(_OVERLAP_TYPE))

    def _search(
        self, windows: _BenchmarkWindows, match_ends: np.ndarray, matched_ids: list[set]
    ) -> None:
        """Update the furthest match end per position and the matched item IDs per text in place."""
        codes = pc.index_in(windows.words.vocabulary, self._words.vocabulary)
        symbols = (
            pc.add(codes, self._size).fill_null(-1).to_numpy()[windows.words.codes]
        )
        first_rows, counts = self._index.search(
            symbols, windows.starts, windows.lengths
        )
        matched = np.flatnonzero(counts)
        # Identical windows map to the same index rows, so deduplicate them before locating.
        results = np.column_stack(
            (first_rows[matched], counts[matched], windows.lengths[matched])
        )
        patterns, pattern_indices = np.unique(results, axis=0, return_inverse=True)
        first_rows, counts, lengths = patterns.T
        positions = self._index.locate(concat_ranges(first_rows, counts))
        np.maximum.at(match_ends, positions, positions + np.repeat(lengths, counts))
        text_indices = find_parent_indices(self._first_symbol, positions).tolist()
        offsets = lengths_to_offsets(counts).tolist()
        for pattern_idx, item_idx in set(
            zip(pattern_indices.tolist(), windows.item[matched].tolist())
        ):
            for text_idx in set(
                text_indices[offsets[pattern_idx] : offsets[pattern_idx + 1]]
            ):
                matched_ids[text_idx].add(windows.item_ids[item_idx])

    def _spans(self, hit_mask: np.ndarray) -> pa.ListArray:
        edges = np.flatnonzero(np.diff(hit_mask, prepend=False))
        text_indices = find_parent_indices(self._first_symbol, edges[0::2])
        starts = (
            self._words.starts[edges[0::2] - text_indices]
            - self._words.first_byte[text_indices]
        )
        ends = (
            self._words.ends[edges[1::2] - 1 - text_indices]
            - self._words.first_byte[text_indices]
        )
        spans = pa.StructArray.from_arrays([starts, ends], fields=list(_SPAN_TYPE))
        span_offsets = np.searchsorted(text_indices, np.arange(self._size + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(span_offsets, spans)
