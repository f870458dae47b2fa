"""Tests that cached encoding, chunked encoding and token files match full-text tokenization."""

import zlib
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from crewledger.llm.arrays import lengths_to_offsets
from crewledger.llm.pfor import decode_blocks, encode_blocks
from crewledger.llm.queries import document_token_counts, token_file_contents
from crewledger.llm.token_counts import count_tokens, encode_in_chunks
from crewledger.llm.token_files import TokenFile, read_token_files, write_token_files
from crewledger.llm.tokenizing import Encoder
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, read_sample_rows

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [
    *"aZstl'é×ÉßİΣ漢😀07.,<>|=! \n\r\t\x0b\x1c\x00\x85\xa0̸́ ᠎ 　",
    *("  ", "'ll", "'re", " the", "한", "<|endoftext|>", "<|ENDOFTEXT|>", "x" * 70),
]
tricky_texts = st.lists(st.sampled_from(FRAGMENTS), min_size=20, max_size=150).map(
    "".join
)


@cache
def encoder(path):
    return Encoder(path.read_text(encoding="utf-8"))


@cache
def library(path):
    return Tokenizer.from_file(str(path))


def reference_token_ids(path, text):
    return library(path).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@settings(deadline=None, max_examples=300)
@given(st.lists(tricky_texts | st.text(), min_size=1, max_size=4), st.booleans())
def test_piecewise_encoding_matches_reference(
    tokenizer_dir, name, texts, with_special_tokens
):
    texts = texts if with_special_tokens else [text.replace("<|", "") for text in texts]
    expected = [reference_token_ids(tokenizer_dir / name, text) for text in texts]
    ids, counts = encoder(tokenizer_dir / name).encode(
        [text.encode() for text in texts]
    )
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_context_dependent_tokenizer_falls_back_to_full_text(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / BYTE_LEVEL))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ids, _ = Encoder(tokenizer.to_str()).encode([b"one, two"])
    assert ids.tolist() == tokenizer.encode("one, two").ids


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@settings(deadline=None, max_examples=300)
@given(tricky_texts, st.integers(1, 30), st.integers(0, 40))
def test_chunked_encoding_matches_reference(
    tokenizer_dir, name, text, overlap, extra_chars
):
    chunks = encode_in_chunks(
        encoder(tokenizer_dir / name), text * 3, 2 * overlap + extra_chars, overlap
    )
    assert list(chain(*chunks)) == reference_token_ids(tokenizer_dir / name, text * 3)


def test_overlap_grows_for_word_longer_than_chunk_then_shrinks(tokenizer_dir):
    text = f"{random_text(1, 200)} {'ab' * 3000} {random_text(2, 5000)}"
    chunks = list(encode_in_chunks(encoder(tokenizer_dir / BYTE_LEVEL), text, 500, 50))
    assert list(chain(*chunks)) == reference_token_ids(tokenizer_dir / BYTE_LEVEL, text)
    assert sum(len(chunk) > 500 for chunk in chunks) <= 2 < len(chunks)


def test_counts_tokens_for_edge_case_rows(spark, tokenizer_dir):
    path = tokenizer_dir / BYTE_LEVEL
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(1, 100_000)]),
        (4, "one"),
        (None, "two words"),
    ]
    expected = [
        (n, len((text or "").encode()), len(reference_token_ids(path, text)))
        for n, text in rows
    ]
    assert (
        list(map(tuple, count_tokens(documents(spark, rows), path).collect()))
        == expected
    )
    assert count_tokens(documents(spark, []), path).collect() == []


def test_token_count_query(spark, corpus, tokenizer_dir):
    expected = []
    for row in read_sample_rows(corpus, "documents"):
        n_tokens = len(reference_token_ids(tokenizer_dir / BYTE_LEVEL, row["text"]))
        expected.append(
            (row["doc_id"], len(row["text"].encode()), n_tokens, n_tokens > 512)
        )
    assert sorted(map(tuple, document_token_counts(spark, corpus).collect())) == sorted(
        expected
    )


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.integers(0, 32),
    st.floats(0, 100),
    st.randoms(),
)
def test_pfor_blocks_round_trip(size, typical_bits, outlier_bits, percentile, rng):
    generator = np.random.default_rng(rng.getrandbits(32))
    bits = np.where(generator.random(size) < 0.07, outlier_bits, typical_bits)
    values = generator.integers(0, 1 << bits).astype(np.uint32)
    words, sizes = encode_blocks(values, percentile)
    assert (
        decode_blocks(words, lengths_to_offsets(sizes)[:-1])[:size].tolist()
        == values.tolist()
    )


def test_outlier_is_stored_as_pfor_exception_without_increasing_bit_width():
    values = 1_000_000 + np.arange(128, dtype=np.uint32) % 8
    values[77] = 2**32 - 1
    words, sizes = encode_blocks(values)
    assert (words[0], words[1] & 255, words[1] >> 8 & 255) == (1_000_000, 3, 1)
    assert sizes.tolist() == [2 + 12 + 2]


def test_token_files_round_trip_edge_case_rows_in_order(
    many_partitions, tokenizer_dir, tmp_path
):
    spark = many_partitions
    path = tokenizer_dir / WORD_LEVEL
    output_dir = tmp_path / "töken files"
    texts = [*EDGE_CASE_TEXTS, *(random_text(n, n) for n in range(100))]
    rows = [
        (None, "first"),
        *[(-5, random_text(1, 400_000))] * 2,
        (-5, "zzz"),
        *enumerate(texts),
    ]
    write_token_files(
        documents(spark, rows[::-1]), output_dir, path, 2**31 + 5, tokens_per_file=1000
    )
    ids = [[*reference_token_ids(path, text), 2**31 + 5] for _, text in rows]
    results = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in results] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in results] == ids
    assert [row.start + row.n_tokens for row in results] == list(
        accumulate(map(len, ids))
    )
    with pa.OSFile(str(min(output_dir.glob("*.pfor")))) as stream:
        assert (
            TokenFile(stream).ids(1000, 1300).tolist() == (ids[0] + ids[1])[1000:1300]
        )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), output_dir, path, 1)


def test_null_id_rows_are_distributed_across_write_tasks(
    many_partitions, tokenizer_dir, tmp_path
):
    spark = many_partitions
    path = tokenizer_dir / WORD_LEVEL
    rows = [(None, text) for text in sorted(random_text(n, 30) for n in range(300))]
    rows += [(n, random_text(n, 5)) for n in range(600)]
    write_token_files(documents(spark, rows[::-1]), tmp_path, path, 1)
    files = spark.read.parquet(str(tmp_path / "_manifest")).collect()
    assert max(file.n_documents for file in files) < 150
    results = sorted(
        read_token_files(spark, tmp_path).collect(), key=lambda row: row.start
    )
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in results]
    assert ids == [[*reference_token_ids(path, text), 1] for _, text in rows]


def test_empty_table_and_truncated_file(spark, tokenizer_dir, tmp_path):
    write_token_files(documents(spark, []), tmp_path, tokenizer_dir / WORD_LEVEL, 1)
    assert read_token_files(spark, tmp_path).collect() == []
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(bytes(100)))


def test_token_file_query(spark, corpus, tokenizer_dir):
    expected, start = [], 0
    for row in sorted(
        read_sample_rows(corpus, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(
            [*reference_token_ids(tokenizer_dir / WORD_LEVEL, row["text"]), 1], "<u4"
        )
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, token_file_contents(spark, corpus).collect())) == expected
