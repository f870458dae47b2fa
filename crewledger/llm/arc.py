"""Reader for versions 1 and 2 of ARC, the web archive format that preceded WARC.

A file starts with a ``filedesc://`` record whose content specifies the version. Each record has a
header line of space-separated fields, the last of which is the length of the content that follows.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from datetime import datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crewledger.llm.archive_streams import (
    MalformedArchive,
    read_archives,
    read_exactly,
    sha1_base32,
    split_http,
)
from crewledger.storage import files
from crewledger.storage.paths import Location

CAPTURE_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "version": pa.int32(),
        "url": pa.string(),
        "ip_address": pa.string(),
        "date": pa.string(),
        "content_type": pa.string(),
        "result_code": pa.string(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)

# Header line patterns by version. Legacy crawlers left unescaped spaces in URLs and content types.
_COMMON_FIELDS_PATTERN = (
    r"(?P<url>.+?) (?P<ip_address>[0-9A-Fa-f]*[.:][0-9A-Fa-f.:]*|-) (?P<date>[0-9]{8,17})"
    r" (?P<content_type>.*?)"
)
_HEADER_PATTERNS = {
    1: re.compile(rf"{_COMMON_FIELDS_PATTERN} (?P<length>[0-9]+)"),
    2: re.compile(
        rf"{_COMMON_FIELDS_PATTERN} (?P<result_code>[0-9]+|-) (?P<checksum>\S+) (?P<location>.+?)"
        r" (?P<declared_offset>[0-9]+) (?P<filename>\S+) (?P<length>[0-9]+)"
    ),
}


def find_arc_files(spark: SparkSession, folder: Location) -> DataFrame:
    """List the ``path`` of every ``.arc`` and ``.arc.gz`` file under a folder."""
    return files.list_files(spark, folder, "*.{arc,arc.gz}")


def read_arc(paths: DataFrame, without: Sequence[str] = ()) -> DataFrame:
    """Read one row per capture using ``CAPTURE_SCHEMA``, excluding the columns in ``without``.

    ``date`` is in ISO 8601 format, as in WARC. ``record_id`` is a deterministic UUID derived from
    the file path, the uncompressed byte ``offset`` and the header line. An empty file yields no
    rows. A malformed or truncated file fails the job with an error that includes its path.
    """
    schema = pa.schema([field for field in CAPTURE_SCHEMA if field.name not in without])
    return read_archives(paths, parse_arc, schema)


def parse_arc(file: str, stream: BinaryIO) -> Iterator[dict]:
    """Yield the captures in a stream, which may contain concatenated files of either version."""
    version, position = None, 0
    while raw_line := stream.readline():
        offset = position
        position = position + len(raw_line)
        line = raw_line.strip().decode("utf-8", "backslashreplace")
        if not line:
            continue
        is_filedesc = line.startswith("filedesc://")
        if version is None and not is_filedesc:
            raise MalformedArchive("the version block is missing")
        # The first and last fields are common to both versions.
        header = _HEADER_PATTERNS[1 if is_filedesc else version].fullmatch(line)
        if not header:
            raise MalformedArchive(f"no version {version} header line at byte {offset}")
        content = read_exactly(stream, int(header["length"]))
        position += len(content)
        if is_filedesc:
            version = _parse_version(content)
            continue
        http_head, payload = split_http(content)
        yield header.groupdict() | {
            "record_id": uuid.uuid5(uuid.NAMESPACE_URL, f"{file} {offset} {line}").urn,
            "file": file,
            "offset": offset,
            "version": version,
            "date": _to_iso_date(header["date"]),
            "http_head": http_head,
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": sha1_base32(payload),
        }


def _parse_version(version_block: bytes) -> int:
    version_match = re.match(rb"\s*([12])\s", version_block)
    if not version_match:
        raise MalformedArchive(f"unknown version in {version_block[:20]!r}")
    return int(version_match[1])


def _to_iso_date(arc_date: str) -> str:
    """Convert a 14-digit ARC date to ISO 8601, tolerating fractional seconds or a missing time."""
    padded = arc_date.ljust(14, "0")
    try:
        timestamp = datetime.fromisoformat(f"{padded[:8]}T{padded[8:14]}")
    except ValueError as error:
        raise MalformedArchive(f"{arc_date} is not a date") from error
    return f"{timestamp.isoformat()}Z"
