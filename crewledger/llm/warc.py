"""Read and write WARC 1.1 records (ISO 28500)."""

from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from crewledger.llm.archive_streams import (
    MalformedArchive,
    read_archives,
    read_exactly,
    sha1_base32,
    split_http,
)
from crewledger.operators.skew import salted_join
from crewledger.storage import files
from crewledger.storage.paths import Location

HTTP_RESPONSE = "application/http; msgtype=response"

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "file": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "ip_address": pa.string(),
        "date": pa.string(),
        "content_type": pa.string(),
        "refers_to": pa.string(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)

_END_OF_RECORD = b"\r\n\r\n"


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty fields and adding the block digest and length."""
    digest = f"sha1:{sha1_base32(block)}"
    computed = {"WARC-Block-Digest": digest, "Content-Length": str(len(block))}
    lines = [
        f"{name}: {value}\r\n"
        for name, value in {**fields, **computed}.items()
        if value
    ]
    return "".join(["WARC/1.1\r\n", *lines, "\r\n"]).encode() + block + _END_OF_RECORD


def read_warc(
    spark: SparkSession, folder: Location, exclude: Sequence[str] = ()
) -> DataFrame:
    """Read the records of all ``.warc`` and ``.warc.gz`` files under a folder.

    Returns the ``RECORD_SCHEMA`` columns not listed in ``exclude``. Revisit records have no payload
    and keep their declared ``payload_digest``. Lengths and SHA-1 digests are validated; an invalid
    record fails the job with its file path. The result is empty if no files match.
    """
    schema = pa.schema([field for field in RECORD_SCHEMA if field.name not in exclude])
    return read_archives(
        files.list_files(spark, folder, "*.{warc,warc.gz}"), parse_warc, schema
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with the ``columns`` of the record that each revisit references."""
    originals = records.where(col("record_type") != "revisit").select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    has_reference = col("refers_to").isNotNull()
    revisits = salted_join(
        records.where(has_reference), originals, ["refers_to"], ["record_id"], "left"
    )
    return records.where(~has_reference).unionByName(revisits, allowMissingColumns=True)


def parse_warc(file: str, stream: BinaryIO) -> Iterator[dict]:
    """Parse and validate a WARC stream, yielding one dict per record."""
    while line := stream.readline():
        if not line.startswith(b"WARC/1."):
            raise MalformedArchive(f"a record begins with {line[:20]!r}")
        fields = _read_fields(stream)
        if not fields.get("content-length", "").isdecimal():
            raise MalformedArchive("a record declares no length")
        block = read_exactly(stream, int(fields["content-length"]))
        if stream.read(len(_END_OF_RECORD)) != _END_OF_RECORD:
            raise MalformedArchive("a record does not end where it declares")
        is_http = fields.get("content-type", "").startswith("application/http")
        http_head, payload = split_http(block) if is_http else (b"", block)
        _verify_digest(fields.get("warc-block-digest"), block)
        declared_digest = fields.get("warc-payload-digest")
        if fields.get("warc-type") in ("response", "resource"):
            digest = _verify_digest(declared_digest, payload)
        else:
            digest = declared_digest and declared_digest.removeprefix("sha1:")
        yield {
            "record_id": _strip_angle_brackets(fields.get("warc-record-id")),
            "file": file,
            "record_type": fields.get("warc-type"),
            "url": _strip_angle_brackets(fields.get("warc-target-uri")),
            "ip_address": fields.get("warc-ip-address"),
            "date": fields.get("warc-date"),
            "content_type": fields.get("content-type"),
            "refers_to": _strip_angle_brackets(fields.get("warc-refers-to")),
            "http_head": http_head,
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": digest,
        }


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode("utf-8", "replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields


def _verify_digest(expected: str | None, content: bytes) -> str:
    digest = sha1_base32(content)
    is_sha1_base32 = (
        expected and expected.startswith("sha1:") and len(expected) == 5 + len(digest)
    )
    if is_sha1_base32 and expected[5:].upper() != digest:
        raise MalformedArchive(f"a record declares {expected} but has sha1:{digest}")
    return digest


def _strip_angle_brackets(uri: str | None) -> str | None:
    return uri and uri.removeprefix("<").removesuffix(">")
