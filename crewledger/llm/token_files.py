"""Read and write a tokenized corpus as compressed binary files, sorted by ascending ``doc_id``.

File layout (all little-endian):

* the concatenated token ids of all documents in the file, as ``pfor`` blocks;
* the block index: the 64-bit word offset of each block, then the end offset of the last block;
* the document table: a 64-bit id, a 64-bit token count and a validity byte (0 for a null id);
* the footer: 64-bit block and document counts, then the eight ``MAGIC`` bytes.

A ``_manifest`` Parquet table is written last, in the same folder. It lists each ``file`` with its
``n_tokens`` and ``start`` offset: the total number of tokens in all preceding files.
"""

import os
import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from crewledger.llm.arrays import lengths_to_offsets
from crewledger.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from crewledger.llm.slices import batch_by_size, iter_rows, to_utf8_bytes
from crewledger.llm.tokenizing import load_encoder, broadcast_tokenizer
from crewledger.operators.ordered import running_totals
from crewledger.storage import files
from crewledger.storage.paths import Location, StoragePath
from crewledger.storage.workspace import materialized
from crewledger.tasks import Batches, map_batches

MAGIC = b"PFORIDS1"

_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("has_id", "?")])
_FOOTER = struct.Struct("<qq8s")
_MANIFEST = "_manifest"
_RANGE_KEY_BYTES = 64
_SLICE_BYTES = 2 << 20
_WRITE_RESULT_SCHEMA = pa.schema(
    {"file": pa.string(), "n_documents": pa.int64(), "n_tokens": pa.int64()}
)
_READ_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)

# The concatenated token ids and document table entries for a batch of documents.
EncodedBatch = tuple[np.ndarray, np.ndarray]


def write_token_files(
    documents: DataFrame,
    folder: Location,
    tokenizer_file: str | os.PathLike,
    end_id: int,
    percentile: float = 90,
    tokens_per_file: int = 1 << 28,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the token ids to a new folder.

    A null or empty text produces only ``end_id``. Every row is written: null ids sort first, and
    rows with the same id are ordered by text. A document never spans files, so a file can exceed
    ``tokens_per_file``. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    write = partial(
        _write_partition,
        files.create_output_folder(spark, folder),
        broadcast_tokenizer(spark, tokenizer_file),
        end_id,
        percentile,
        tokens_per_file,
    )
    # Sort before tokenizing, because range partitioning evaluates its input twice to sample it.
    # The text prefix preserves sort order and spreads null or skewed ids across partitions.
    sorted_df = (
        documents.select(
            col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
        )
        .repartitionByRange("doc_id", substring("text", 1, _RANGE_KEY_BYTES))
        .sortWithinPartitions("doc_id", "text")
    )
    with materialized(
        map_batches(sorted_df, write, _WRITE_RESULT_SCHEMA)
    ) as file_stats:
        cumulative_df = running_totals(file_stats, [], ["file"], {"start": "n_tokens"})
        manifest = cumulative_df.withColumn("start", col("start") - col("n_tokens"))
        manifest.write.parquet(str(StoragePath(spark, folder) / _MANIFEST))


def read_token_files(spark: SparkSession, folder: Location) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers, including the end id.
    """
    path = StoragePath(spark, folder)
    manifest = spark.read.parquet(str(path / _MANIFEST)).select("file", "start")
    partitioned_df = manifest.repartitionByRange(max(1, manifest.count()), "file")
    return map_batches(
        partitioned_df, partial(_read_partition, path.qualified()), _READ_SCHEMA
    )


class TokenFile:
    """Random-access reader for an open token file. Decodes only the blocks that a read needs."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        footer_offset = stream.size() - _FOOTER.size
        footer = stream.read_at(_FOOTER.size, max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        n_blocks, n_documents, _ = _FOOTER.unpack(footer)
        index_bytes = 8 * (n_blocks + 1)
        table_bytes = _DOCUMENT_DTYPE.itemsize * n_documents
        metadata = stream.read_at(
            index_bytes + table_bytes, footer_offset - index_bytes - table_bytes
        )
        self._block_starts = np.frombuffer(metadata, "<i8", n_blocks + 1)
        self.documents = np.frombuffer(metadata, _DOCUMENT_DTYPE, offset=index_bytes)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)`` of this file."""
        first_block, offset = divmod(start, BLOCK_SIZE)
        bounds = self._block_starts[first_block : -(-stop // BLOCK_SIZE) + 1]
        content = self._stream.read_at(4 * (bounds[-1] - bounds[0]), 4 * bounds[0])
        decoded = decode_blocks(np.frombuffer(content, "<u4"), bounds[:-1] - bounds[0])
        return decoded[offset : offset + stop - start]


def _write_partition(
    folder: str,
    tokenizer: Broadcast,
    end_id: int,
    percentile: float,
    tokens_per_file: int,
    batches: Batches,
) -> Batches:
    row_batches = batch_by_size(
        iter_rows(batches), lambda row: len(row["text"]) + 64, _SLICE_BYTES
    )
    encoded = (_encode(tokenizer, rows, end_id) for rows in row_batches)
    for first_batch, name in zip(encoded, files.task_file_names(".pfor")):
        with files.created(f"{folder}/{name}") as stream:
            table = _write_file(
                stream, chain([first_batch], encoded), percentile, tokens_per_file
            )
        yield pa.record_batch(
            [[name], [len(table)], [table["n_tokens"].sum()]],
            schema=_WRITE_RESULT_SCHEMA,
        )


def _encode(tokenizer: Broadcast, rows: list[dict], end_id: int) -> EncodedBatch:
    ids, counts = load_encoder(tokenizer.value).encode([row["text"] for row in rows])
    table = [
        (row["doc_id"] or 0, count + 1, row["doc_id"] is not None)
        for row, count in zip(rows, counts.tolist())
    ]
    return np.insert(ids, np.cumsum(counts), end_id), np.array(table, _DOCUMENT_DTYPE)


def _write_file(
    stream: pa.NativeFile,
    encoded: Iterable[EncodedBatch],
    percentile: float,
    max_tokens: int,
) -> np.ndarray:
    """Write batches until the file reaches ``max_tokens``, and return its document table."""
    block_sizes, tables, n_tokens = [], [], 0

    def write_blocks(ids: np.ndarray) -> None:
        words, sizes = encode_blocks(ids, percentile)
        stream.write(words)
        block_sizes.append(sizes)

    buffer = np.zeros(0, np.uint32)
    for ids, table in encoded:
        buffer = np.concatenate((buffer, ids))
        full_blocks, buffer = np.split(buffer, [len(buffer) // BLOCK_SIZE * BLOCK_SIZE])
        write_blocks(full_blocks)
        tables.append(table)
        n_tokens += len(ids)
        if n_tokens >= max_tokens:
            break
    write_blocks(buffer)
    index = lengths_to_offsets(np.concatenate(block_sizes))
    table = np.concatenate(tables)
    stream.write(index.astype("<i8").tobytes() + table.tobytes())
    stream.write(_FOOTER.pack(len(index) - 1, len(table), MAGIC))
    return table


def _read_partition(folder: str, batches: Batches) -> Batches:
    for entry in iter_rows(batches):
        with files.open_input_file(f"{folder}/{entry['file']}") as stream:
            yield from _read_documents(TokenFile(stream), entry["start"])


def _read_documents(file: TokenFile, file_start: int) -> Iterator[pa.RecordBatch]:
    counts = file.documents["n_tokens"]
    offsets = lengths_to_offsets(counts)
    for indices in batch_by_size(range(len(counts)), counts.item, _SLICE_BYTES // 4):
        table = file.documents[indices]
        bounds = offsets[indices[0] : indices[-1] + 2]
        ids = np.split(file.ids(bounds[0], bounds[-1]), bounds[1:-1] - bounds[0])
        columns = [
            pa.array(table["doc_id"].copy(), mask=~table["has_id"]),
            file_start + bounds[:-1],
            np.diff(bounds),
            [doc_tokens.tobytes() for doc_tokens in ids],
        ]
        yield pa.record_batch(columns, schema=_READ_SCHEMA)
