"""Shared ARC and WARC helpers for gzip detection, length-prefixed reads and HTTP parsing."""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame

from crewledger.llm.slices import batch_by_size, iter_rows
from crewledger.storage import files
from crewledger.tasks import Batches, map_batches

_GZIP_MAGIC = b"\x1f\x8b"
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_READ_CHUNK_BYTES = 1 << 24
_BATCH_BYTES = 4 << 20


class MalformedArchive(ValueError):
    """Raised when an archive violates its format or its content does not match its headers."""


def read_archives(
    paths: DataFrame,
    parse: Callable[[str, BinaryIO], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Read the records from each ``path``, streaming to keep memory use low for any file size.

    Only the fields in ``schema`` are returned from the Python worker.
    """

    def iter_records(batches: Batches) -> Iterator[dict]:
        for row in iter_rows(batches):
            with io.BufferedReader(files.open_input_file(row["path"]), 1 << 20) as raw:
                stream = (
                    gzip.GzipFile(fileobj=raw)
                    if raw.peek(2)[:2] == _GZIP_MAGIC
                    else raw
                )
                try:
                    yield from parse(row["path"], stream)
                except (MalformedArchive, EOFError, gzip.BadGzipFile) as error:
                    raise MalformedArchive(f"{row['path']}: {error}") from error

    def read_partition(batches: Batches) -> Batches:
        for records in batch_by_size(
            iter_records(batches), _estimate_record_bytes, _BATCH_BYTES
        ):
            yield pa.RecordBatch.from_pylist(records, schema)

    return map_batches(paths, read_partition, schema)


def read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes, in chunks to avoid a huge allocation on a corrupt length."""
    chunks, remaining = [], length
    while remaining:
        chunks.append(stream.read(min(remaining, _READ_CHUNK_BYTES)))
        if not chunks[-1]:
            raise MalformedArchive(
                f"a record declares {length} bytes, but {remaining} are missing"
            )
        remaining -= len(chunks[-1])
    return b"".join(chunks)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its head (including the blank line) and its payload.

    Non-HTTP content is returned as the payload, with an empty head.
    """
    if not block.startswith(b"HTTP/"):
        return b"", block
    blank_line = _HTTP_HEADER_END.search(block)
    header_end = blank_line.end() if blank_line else len(block)
    return block[:header_end], block[header_end:]


def sha1_base32(content: bytes) -> str:
    """Return the Base32 SHA-1 digest used by web archives, without the ``sha1:`` prefix."""
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def _estimate_record_bytes(record: dict) -> int:
    return len(record["http_head"]) + len(record["payload"]) + 512
