"""Helpers for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names used internally by the operators, added to inputs to catch name collisions.
CLASHING_COLUMNS = (
    "score count row key size shard slot tokens weight block kept keep_id component_id other_id "
    "start n_tokens overlap spans verdict found digest signature _salt _slice"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!... --- 123",
    "one",
    "Ünïcödé ΣΊΣΥΦΟΣ İstanbul é 漢字かな 한국어 👩‍👩‍👧 no break wide　space",
    "nul\x00byte and \x1c separators \x85 too",
    "it's they'll  we'd   <|endoftext|> <|ENDOFTEXT|> a×b ÷ 3.14\n\n\nend ",
]


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from the rows and add all ``CLASHING_COLUMNS``."""
    df = spark.createDataFrame(list(rows), schema)
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def collect_by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by ``doc_id``."""
    return {row.doc_id: row for row in df.collect()}


def read_sample_rows(folder, table_name: str) -> list[dict]:
    """Read a sample table without using Spark."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def assert_equals_sql(result: DataFrame, folder, sql: str) -> None:
    """Assert that the result's columns and rows match a DuckDB query over the folder's tables."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
            )
        expected = connection.execute(sql).fetchall()
        assert result.columns == [column[0] for column in connection.description]
    assert sorted(map(tuple, result.collect())) == sorted(expected)
