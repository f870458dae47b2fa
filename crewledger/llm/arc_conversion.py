"""Conversion of legacy ARC files to WARC, with payload deduplication."""

import uuid
import zlib
from collections.abc import Iterable
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    length,
    octet_length,
    struct,
    to_json,
)

from crewledger.functions import ColumnOrName, as_column
from crewledger.llm.arc import read_arc
from crewledger.llm.slices import iter_rows
from crewledger.llm.warc import HTTP_RESPONSE, format_record
from crewledger.operators.skew import with_group_aggregates
from crewledger.storage import files
from crewledger.storage.paths import Location
from crewledger.storage.workspace import materialize
from crewledger.tasks import Batches, map_batches

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_GZIP_WBITS = 31
_MAX_BROADCAST_BYTES = 32 << 20
_MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string(), "n_captures": pa.int64(), "n_bytes": pa.int64()}
)


def convert_arc_to_warc(
    paths: DataFrame,
    folder: Location,
    order_by: ColumnOrName = "date",
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    compression_level: int = 4,
) -> DataFrame:
    """Convert the ARC files at ``paths`` to WARC files in a new folder and return a manifest.

    HTTP captures become ``response`` records and all others ``resource`` records, with the original
    URL and timestamp, a derived ID and SHA-1 digests. HTTP payloads of at least
    ``min_revisit_bytes`` are deduplicated: the first capture by ``order_by`` (an expression over
    the ``read_arc`` columns) keeps its payload, and the rest become ``revisit`` references to it.

    Record ID breaks ties, including between duplicate captures. Empty payloads are deduplicated
    like any other. Each record is a separate gzip member and is never split across files, so a
    file can exceed ``file_bytes``. No files are written if there are no captures.
    """
    output_path = files.create_output_folder(paths.sparkSession, folder)
    revisits = _find_revisits(
        read_arc(paths, without=["payload"]), order_by, min_revisit_bytes
    )
    captures = read_arc(paths, without=["file"]).join(revisits, "record_id", "left")
    write_partition = partial(
        _write_partition, output_path, file_bytes, compression_level
    )
    return materialize(map_batches(captures, write_partition, _MANIFEST_SCHEMA))


def _find_revisits(
    captures: DataFrame, order_by: ColumnOrName, min_bytes: int
) -> DataFrame:
    """Return the ``record_id`` and ``original`` of each capture with a duplicate payload."""
    eligible = captures.where(
        (length("http_head") > 0) & (col("payload_bytes") >= min_bytes)
    )
    capture_ref = struct(
        as_column(order_by).alias("precedence"), "record_id", "url", "date"
    )
    dedupe_keys = ["payload_digest", "payload_bytes"]
    candidates = materialize(
        eligible.select(*dedupe_keys, "record_id", capture_ref.alias("own"))
    )
    aggregates = {"original": F.min("own"), "copies": count("*")}
    duplicates = with_group_aggregates(
        candidates, dedupe_keys, aggregates, ["record_id"], col("copies") > 1
    )
    revisits = materialize(
        duplicates.where(col("record_id") != col("original.record_id")).select(
            "record_id", col("original").dropFields("precedence").alias("original")
        )
    )
    [estimated_bytes] = revisits.select(
        F.sum(octet_length(to_json(struct("*"))))
    ).first()
    return (
        broadcast(revisits)
        if (estimated_bytes or 0) <= _MAX_BROADCAST_BYTES
        else revisits
    )


def _write_partition(
    folder: str, file_bytes: int, level: int, batches: Batches
) -> Batches:
    captures = iter_rows(batches, at_once=64)
    for first_capture, name in zip(captures, files.task_file_names(".warc.gz")):
        with files.created(f"{folder}/{name}") as stream:
            stream.write(
                zlib.compress(
                    _format_warcinfo_record(name, first_capture), level, _GZIP_WBITS
                )
            )
            n_captures = _write_captures(
                stream, chain([first_capture], captures), file_bytes, level
            )
            n_bytes = stream.tell()
        yield pa.record_batch(
            [[name], [n_captures], [n_bytes]], schema=_MANIFEST_SCHEMA
        )


def _write_captures(
    stream: pa.NativeFile, captures: Iterable[dict], file_bytes: int, level: int
) -> int:
    n_captures = 0
    for capture in captures:
        stream.write(zlib.compress(_format_capture_record(capture), level, _GZIP_WBITS))
        n_captures += 1
        if stream.tell() >= file_bytes:
            break
    return n_captures


def _format_warcinfo_record(name: str, first_capture: dict) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, first_capture['record_id']).urn}>",
        "WARC-Date": first_capture["date"],
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    block = b"format: WARC File Format 1.1\r\ndescription: converted from ARC\r\n"
    return format_record(fields, block)


def _format_capture_record(capture: dict) -> bytes:
    http_head = capture["http_head"]
    original = capture["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response" if http_head else "resource",
        "WARC-Record-ID": f"<{capture['record_id']}>",
        "WARC-Date": capture["date"],
        "WARC-Target-URI": quote(capture["url"], _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{capture['payload_digest']}",
        "Content-Type": (
            HTTP_RESPONSE if http_head else _media_type(capture["content_type"])
        ),
    }
    if capture["ip_address"] not in ("-", "0.0.0.0"):
        fields["WARC-IP-Address"] = capture["ip_address"]
    if not original:
        return format_record(fields, http_head + capture["payload"])
    revisit_fields = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": f"<{original['record_id']}>",
        "WARC-Refers-To-Target-URI": quote(original["url"], _URI_SAFE_CHARS),
        "WARC-Refers-To-Date": original["date"],
    }
    return format_record(fields | revisit_fields, http_head)


def _media_type(content_type: str) -> str:
    return (
        content_type
        if "/" in content_type and content_type.isprintable()
        else "application/octet-stream"
    )
