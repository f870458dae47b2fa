"""Exact deduplication using a tree merge of sorted runs of digests.

Each partition sorts its text digests into runs. In every round, a node receives runs from
``fan_in`` peers, merges them, and keeps one entry per text. A single binomial tree would collect
the whole corpus at its root, so each digest range has its own tree: round ``r`` routes an entry to
the peer whose ``r``-th digit matches the digest's. This balances the load across nodes and avoids
skew, since a node emits just one entry even for a text with a million copies.
"""

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    lpad,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from crewledger.llm.arrays import is_run_start
from crewledger.llm.slices import iter_rows, to_utf8_bytes
from crewledger.llm.texts import filter_by_id
from crewledger.operators.skew import salted_join
from crewledger.storage.workspace import materialize
from crewledger.tasks import Batches, map_batches

# A key is the SHA-256 of a text followed by its length and an independent 64-bit hash, so two
# entries are merged only when all three match.
_KEY_BYTES = 32 + 8 + 8
_ENTRY_DTYPE = np.dtype(
    [("key", f"S{_KEY_BYTES}"), ("keep_id", "<i8"), ("group_size", "<i8")]
)
_RUN_SCHEMA = pa.schema({"node": pa.int64(), "run": pa.binary()})
_GROUP_SCHEMA = pa.schema(
    {"key": pa.binary(), "keep_id": pa.int64(), "group_size": pa.int64()}
)
_KEEP_STRATEGIES = {"smallest": np.minimum, "largest": np.maximum}


def exact_duplicates(
    documents: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    fan_in: int = 8,
    rows_per_node: int = 500_000,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Only identical texts are duplicates, with null treated as empty. Each group keeps the document
    with the smallest or largest ID. As a final check, the texts in each group are compared byte
    for byte; a mismatch, which would require a SHA-256 collision, fails the job.

    Duplicate rows all count toward the group size and get the same result. A row with a null ID
    cannot be referenced, so it is kept as a singleton group. Empty input gives an empty result.
    """
    text_bytes = to_utf8_bytes("text")
    check_fields = [
        unhex(lpad(F.hex(f(text_bytes)), 16, "0")) for f in (length, xxhash64)
    ]
    key = concat(_sha256(text_bytes), *check_fields)
    keyed_df = materialize(
        documents.select(col("doc_id").cast("long"), key.alias("key"))
    )

    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_nodes = max(n_partitions, math.ceil(keyed_df.count() / rows_per_node))
    tree = _MergeTree.spanning(n_nodes, fan_in, _KEEP_STRATEGIES[keep])
    groups_df = materialize(tree.merge(keyed_df.dropna()).where(col("group_size") > 1))

    has_id = col("doc_id").isNotNull()
    keep_id = when(has_id, coalesce("keep_id", "doc_id"))
    result_df = materialize(
        salted_join(keyed_df, groups_df, ["key"], ["doc_id"], "left").select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce(when(has_id, col("group_size")), lit(1)).alias("group_size"),
            keep_id.eqNullSafe(col("doc_id")).alias("kept"),
            lower(F.hex(substring("key", 1, 32))).alias("text_sha256"),
        )
    )
    _check_hash_collisions(
        filter_by_id(
            documents.select("doc_id", "text"), result_df.where("group_size > 1")
        )
    )
    return result_df


def _sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


def _check_hash_collisions(duplicates_df: DataFrame) -> None:
    """Raise if different texts share a digest, by comparing the min and max text per digest."""
    text_bytes = to_utf8_bytes("text")
    groups_df = duplicates_df.groupBy(_sha256(text_bytes)).agg(
        when(F.min(text_bytes) != F.max(text_bytes), F.min("doc_id")).alias("doc_id")
    )
    [doc_id] = groups_df.select(F.min("doc_id")).first()
    if doc_id is not None:
        raise RuntimeError(f"document {doc_id} shares its digest with a different text")


@dataclass(frozen=True)
class _MergeTree:
    """A merge tree whose node IDs have ``rounds`` digits in base ``radix``."""

    radix: int
    rounds: int
    choose: np.ufunc

    @classmethod
    def spanning(
        cls, min_nodes: int, fan_in: int, keep_strategy: np.ufunc
    ) -> "_MergeTree":
        """Build a tree of at least ``min_nodes`` nodes, minimizing rounds and then node count."""
        if fan_in < 2:
            raise ValueError("a merge needs at least two runs")
        rounds = max(1, math.ceil(math.log(min_nodes, fan_in)))
        return cls(max(2, math.ceil(min_nodes ** (1 / rounds))), rounds, keep_strategy)

    def merge(self, keyed_df: DataFrame) -> DataFrame:
        """Aggregate to one row per ``key``, with its ``keep_id`` and ``group_size``."""
        runs_df = map_batches(keyed_df, self._leaves, _RUN_SCHEMA)
        for level in range(1, self.rounds + 1):
            runs_df = self._exchange(runs_df, level)
        return map_batches(runs_df, _unpack_runs, _GROUP_SCHEMA)

    def _leaves(self, batches: Batches) -> Batches:
        for batch in filter(len, batches):
            entries = np.ones(batch.num_rows, _ENTRY_DTYPE)
            entries["key"], entries["keep_id"] = (
                batch["key"].to_pylist(),
                batch["doc_id"],
            )
            # Derive the node from the batch contents so a retried task starts from the same node.
            node = hash(tuple(entries["keep_id"].tolist())) % self.radix**self.rounds
            yield self._addressed(self._merged(entries), node, 0)

    def _exchange(self, runs_df: DataFrame, level: int) -> DataFrame:
        def merge_node_runs(node_runs: pa.Table) -> pa.Table:
            entries = np.frombuffer(
                b"".join(node_runs["run"].to_pylist()), _ENTRY_DTYPE
            )
            node = node_runs["node"][0].as_py()
            return pa.Table.from_batches(
                [self._addressed(self._merged(entries), node, level)]
            )

        return runs_df.groupBy("node").applyInArrow(
            merge_node_runs, from_arrow_schema(_RUN_SCHEMA)
        )

    def _merged(self, entries: np.ndarray) -> np.ndarray:
        """Sort and reduce to one entry per key. The stable sort detects and merges sorted runs."""
        entries = entries[np.argsort(entries["key"], kind="stable")]
        group_starts = np.flatnonzero(is_run_start(entries["key"]))
        merged = entries[group_starts]
        merged["keep_id"] = self.choose.reduceat(entries["keep_id"], group_starts)
        merged["group_size"] = np.add.reduceat(entries["group_size"], group_starts)
        return merged

    def _addressed(self, run: np.ndarray, node: int, level: int) -> pa.RecordBatch:
        """Partition a node's run among its peers for the next round."""
        stride = self.radix**level
        digits = run["key"].astype("S8").view("<u8") // stride % self.radix
        first_peer = node - node // stride % self.radix * stride
        unique_digits = np.unique(digits).tolist()
        peers = [first_peer + digit * stride for digit in unique_digits]
        payloads = [run[digits == digit].tobytes() for digit in unique_digits]
        return pa.record_batch([peers, payloads], schema=_RUN_SCHEMA)


def _unpack_runs(batches: Batches) -> Batches:
    for row in iter_rows(batches, at_once=1):
        run = np.frombuffer(row["run"], _ENTRY_DTYPE)
        keys = run["key"].copy().view(f"V{_KEY_BYTES}").tolist()
        yield pa.record_batch(
            [keys, run["keep_id"].copy(), run["group_size"].copy()],
            schema=_GROUP_SCHEMA,
        )
