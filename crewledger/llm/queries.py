"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic) and
``benchmark`` (item_id, text). Tokenizer files are looked up in ``tokenizer_dir``, which defaults to
the environment variable ``TOKENIZER_DIR``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    log,
    octet_length,
    replace,
    sha2,
    zeroifnull,
)

from crewledger.functions import alias_columns
from crewledger.llm.decontamination import decontaminate
from crewledger.llm.exact_duplicates import exact_duplicates
from crewledger.llm.language import identify_languages, train_language_model
from crewledger.llm.minhash import Similarity
from crewledger.llm.mixing import MixTarget, Mixture, plan_mixture
from crewledger.llm.near_duplicates import near_duplicates
from crewledger.llm.sharding import assign_shards
from crewledger.llm.slices import to_utf8_bytes
from crewledger.llm.token_counts import count_tokens, token_count
from crewledger.llm.token_files import read_token_files, write_token_files
from crewledger.llm.toxicity import score_toxicity, train_toxicity_model
from crewledger.storage.paths import Location, StoragePath
from crewledger.storage.workspace import resolve_output_folder

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
CONTEXT_TOKENS = 512
NUM_SHARDS = 8
TRAINING_MIX_TARGET = MixTarget(entropy=0.95, max_epochs=2.0, budget_share=0.9)


def read_table(spark: SparkSession, folder: Location, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(str(StoragePath(spark, folder) / f"{name}.parquet"))


def training_mixture(documents: DataFrame, tokenizer_dir: str | None = None) -> Mixture:
    """Plan a mixture for ``TRAINING_MIX_TARGET``, counting tokens with the training tokenizer."""
    tokenizer_path = _tokenizer_file(tokenizer_dir, TRAINING_TOKENIZER)
    n_tokens = token_count(
        documents.sparkSession, "text", tokenizer_path, chunk_chars=1 << 20
    )
    return plan_mixture(documents, n_tokens, TRAINING_MIX_TARGET)


def store_training_tokens(
    documents: DataFrame,
    output: Location | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, and read back each document's ``start``, ``n_tokens`` and checksum."""
    spark = documents.sparkSession
    folder = resolve_output_folder(spark, output, "tokens")
    tokenizer_path = _tokenizer_file(tokenizer_dir, TRAINING_TOKENIZER)
    write_token_files(documents, folder, tokenizer_path, END_OF_DOCUMENT)
    stored_tokens = read_token_files(spark, folder)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mixture(
    spark: SparkSession, folder: Location, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document occurrence in the training mix, with its position in training order."""
    return training_mixture(read_table(spark, folder, "documents"), tokenizer_dir).draws


def document_languages(spark: SparkSession, folder: Location) -> DataFrame:
    """Predict each document's language, training on the three quarters not ``held_out``."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        documents, train_language_model(documents.where(~held_out))
    )
    columns = alias_columns(held_out=held_out, lang_pred="best_language")
    return predictions.select("doc_id", *columns, "score", "margin", "rejected")


def benchmark_contamination(spark: SparkSession, folder: Location) -> DataFrame:
    """Count the words in each document that are covered by benchmark 10-grams."""
    tables = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    summary_columns = alias_columns(
        n_items=F.size("items").cast("long"),
        items_sha256=sha2(array_join("items", ","), 256),
        contaminated=col("n_hit") > 0,
        n_spans=F.size("spans").cast("long"),
    )
    return decontaminate(*tables).select("doc_id", "n_words", "n_hit", *summary_columns)


def document_toxicity(spark: SparkSession, folder: Location) -> DataFrame:
    """Score each document's toxicity, training on the two thirds of labels not ``held_out``."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    model = train_toxicity_model(
        documents, read_table(spark, folder, "labels").where(~held_out)
    )
    columns = alias_columns(
        held_out=held_out,
        score="score",
        predicted=col("toxic").cast("int"),
        n_offending_sentences=F.size("sentences"),
    )
    return score_toxicity(documents, model).select("doc_id", *columns)


def near_duplicate_groups(spark: SparkSession, folder: Location) -> DataFrame:
    """Cluster documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    return near_duplicates(
        read_table(spark, folder, "documents"), Similarity(shingle_words=2)
    )


def exact_duplicate_groups(spark: SparkSession, folder: Location) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as kept."""
    return exact_duplicates(read_table(spark, folder, "documents"), keep="largest")


def document_shards(spark: SparkSession, folder: Location) -> DataFrame:
    """Assign documents to shards of equal byte size, clustered by text statistics.

    The dimensions are log size, log mean line length and bytes per character, which distinguishes
    writing systems. Identical texts have identical coordinates.
    """
    size = length(to_utf8_bytes("text")) + 1
    n_lines = size - zeroifnull(octet_length(replace("text", lit("\n"))))
    dimensions = [
        log(size),
        log(size / n_lines),
        size / (zeroifnull(length("text")) + 1),
    ]
    assignment = assign_shards(
        read_table(spark, folder, "documents"), dimensions, shards=NUM_SHARDS
    )
    law_col = lit("bytes").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    return assignment.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def token_file_contents(
    spark: SparkSession,
    folder: Location,
    output: Location | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Run ``store_training_tokens`` on all documents."""
    return store_training_tokens(
        read_table(spark, folder, "documents"), output, tokenizer_dir
    )


def document_token_counts(
    spark: SparkSession, folder: Location, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, flagging documents that exceed the context length."""
    tokenizer_path = _tokenizer_file(tokenizer_dir, COUNTING_TOKENIZER)
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer_path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _tokenizer_file(folder: str | None, name: str) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name
