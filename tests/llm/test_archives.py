"""Round-trip tests for ARC-to-WARC conversion. All archives, valid or corrupt, are synthetic."""

import gzip
import io

import pytest

from crewledger.llm import arc_conversion
from crewledger.llm.arc import find_arc_files, parse_arc
from crewledger.llm.arc_conversion import convert_arc_to_warc
from crewledger.llm.archive_streams import MalformedArchive
from crewledger.llm.warc import format_record, parse_warc, read_warc, resolve_revisits

HEAD = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
EMPTY_SHA1 = "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
RECORD_LIKE_PAYLOAD = (
    b"\nhttp://x.example/ - 20010101000000 text/html 5\n\r\n\r\nWARC/1.1\xff"
)


def make_arc_record(
    version, url, content, date="19961104142103", content_type="text/html"
):
    v2_fields = " 200 - http://moved.example/ 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {content_type}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def arc(version, *captures):
    version_block = make_arc_record(
        version, "filedesc://old.arc", b"%d 0 Example\nURL IP-address\n" % version
    )
    return [
        version_block,
        *(make_arc_record(version, *capture) for capture in captures),
    ]


def parse_arc_bytes(content):
    return list(parse_arc("old.arc", io.BytesIO(content)))


@pytest.mark.parametrize("version", [1, 2])
def test_parses_header_lines_and_declared_lengths(version):
    captures = [
        (
            "http://a.example/a b",
            HEAD + RECORD_LIKE_PAYLOAD,
            "199611041421",
            "text/html; charset=x",
        ),
        ("dns:a.example", b"a.example. IN A 192.0.2.7"),
    ]
    http_record, dns_record = parse_arc_bytes(b"".join(arc(version, *captures)))
    assert (http_record["version"], http_record["url"]) == (
        version,
        "http://a.example/a b",
    )
    assert (http_record["date"], http_record["content_type"]) == (
        "1996-11-04T14:21:00Z",
        "text/html; charset=x",
    )
    assert (http_record["http_head"], http_record["payload"]) == (
        HEAD,
        RECORD_LIKE_PAYLOAD,
    )
    assert http_record.get("result_code") == {1: None, 2: "200"}[version]
    assert (dns_record["http_head"], dns_record["payload"]) == (b"", captures[1][1])


@pytest.mark.parametrize(
    "content, problem",
    [
        (b"".join(arc(1, ("http://a.example/", HEAD)))[:-9], "8 are missing"),
        (make_arc_record(1, "http://a.example/", HEAD), "version block is missing"),
        (b"".join(arc(3)), "unknown version"),
        (
            b"".join(arc(2)) + make_arc_record(1, "http://a.example/", HEAD),
            "no version 2 header",
        ),
        (b"".join(arc(1, ("http://a.example/", HEAD, "19961304000000"))), "not a date"),
    ],
)
def test_malformed_arc_raises(content, problem):
    with pytest.raises(MalformedArchive, match=problem):
        parse_arc_bytes(content)


def test_warc_block_digest_mismatch_raises():
    content = format_record({"WARC-Type": "resource"}, b"content")
    with pytest.raises(MalformedArchive, match="declares sha1"):
        list(parse_warc("a.warc", io.BytesIO(content.replace(b"content", b"CONTENT"))))


@pytest.fixture
def legacy(tmp_path):
    folder = tmp_path / "old crawl"
    folder.mkdir()
    duplicates = [
        (f"http://copy.example/{n}", HEAD + b"same", f"200{n}0101000000")
        for n in (3, 1, 2, 2)
    ]
    edge_cases = [
        ("http://long.example/é x", HEAD + RECORD_LIKE_PAYLOAD * 100_000),
        ("http://empty.example/1", HEAD, "20000101000000"),
        ("http://empty.example/2", HEAD, "20010101000000"),
        ("dns:copy.example", b"same"),
    ]
    (folder / "a.arc").write_bytes(
        b"".join(arc(1, *duplicates[:2]) + arc(2, *edge_cases))
    )
    (folder / "b.arc.gz").write_bytes(
        b"".join(map(gzip.compress, arc(2, *duplicates[2:])))
    )
    (folder / "nothing.arc").write_bytes(b"")
    return folder


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_round_trip(many_partitions, legacy, tmp_path, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(arc_conversion, "_MAX_BROADCAST_BYTES", broadcast_bytes)
    spark, folder = many_partitions, tmp_path / "warc"
    manifest = convert_arc_to_warc(
        find_arc_files(spark, legacy), folder, file_bytes=1000
    ).collect()
    assert sum(row.n_captures for row in manifest) == 8
    assert sorted(row.file for row in manifest) == sorted(
        path.name for path in folder.iterdir()
    )
    for path in folder.iterdir():
        assert gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")

    records = (
        resolve_revisits(read_warc(spark, folder), ["url"])
        .dropna(subset="url")
        .collect()
    )
    actual = [
        (r.url, r.record_type, r.payload, r.original and r.original.url)
        for r in records
    ]
    assert sorted(actual) == [
        ("dns:copy.example", "resource", b"same", None),
        ("http://copy.example/1", "response", b"same", None),
        *[
            (f"http://copy.example/{n}", "revisit", b"", "http://copy.example/1")
            for n in (2, 2, 3)
        ],
        ("http://empty.example/1", "response", b"", None),
        ("http://empty.example/2", "revisit", b"", "http://empty.example/1"),
        (
            "http://long.example/%C3%A9%20x",
            "response",
            RECORD_LIKE_PAYLOAD * 100_000,
            None,
        ),
    ]
    assert len({row.record_id for row in records}) == 8
    [revisit] = [row for row in records if row.url == "http://empty.example/2"]
    assert (revisit.payload_digest, revisit.date) == (
        EMPTY_SHA1,
        "2001-01-01T00:00:00Z",
    )
    assert (revisit.http_head, revisit.ip_address) == (HEAD, "192.0.2.7")


def test_min_revisit_bytes_excludes_small_payloads(spark, legacy, tmp_path):
    convert_arc_to_warc(
        find_arc_files(spark, legacy), tmp_path / "warc", min_revisit_bytes=4
    )
    assert (
        read_warc(spark, tmp_path / "warc").where("record_type = 'revisit'").count()
        == 3
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    assert (
        convert_arc_to_warc(
            find_arc_files(spark, tmp_path), tmp_path / "warc"
        ).collect()
        == []
    )
    assert read_warc(spark, tmp_path / "warc").collect() == []
