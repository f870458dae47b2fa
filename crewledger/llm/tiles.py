"""Compare candidates within tasks, in bounded-size tiles, without materializing pairs as rows.

A tile is keyed by ``(bucket, low_block, high_block)``. Each row has a ``doc_id``, its ``block`` and
its current ``component_id``. In a single-block tile, every pair of rows is a candidate. In a
two-block tile, the candidates are the cross product of the two blocks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.pandas.types import to_arrow_schema

from crewledger.llm.arrays import is_run_start, byte_rows, concat_ranges, run_starts
from crewledger.llm.minhash import ShingleSets, Similarity
from crewledger.llm.slices import to_utf8_bytes
from crewledger.llm.texts import filter_by_id
from crewledger.storage.workspace import materialize
from crewledger.tasks import Batches, map_batches

_TILE_KEYS = ("bucket", "low_block", "high_block")
_PAIR_BATCH_SIZE = 100_000
_SIGNATURES_AT_ONCE, _TEXTS_AT_ONCE = 8192, 256
_EDGE_SCHEMA = pa.schema({"doc_id": pa.int64(), "other_id": pa.int64()})


@dataclass(frozen=True)
class TileLinker:
    """Finds edges that connect all similar candidates in each tile.

    If ``banded``, buckets are LSH band buckets and a pair only counts in its first shared bucket.
    """

    similarity: Similarity
    banded: bool

    def links(
        self, tiles: DataFrame, sketches: DataFrame, documents: DataFrame
    ) -> DataFrame:
        """Return verified ``(doc_id, other_id)`` edges. Texts of pruned rows are not shuffled."""
        with_signatures = tiles.join(
            sketches.select("doc_id", "n_shingles", "signature"), "doc_id"
        )
        candidates = materialize(
            _map_tiles(
                with_signatures, self._prune, to_arrow_schema(with_signatures.schema)
            )
        )
        texts = filter_by_id(
            documents.select("doc_id", to_utf8_bytes("text").alias("text")), candidates
        )
        return materialize(
            _map_tiles(candidates.join(texts, "doc_id"), self._verify, _EDGE_SCHEMA)
        )

    def _prune(self, batches: Batches) -> Batches:
        """Keep rows with at least one candidate pair that passes the sequential signature test."""
        for batch in _rebatch_by_tile(batches, _SIGNATURES_AT_ONCE):
            is_candidate = np.zeros(len(batch), bool)
            for left, right in self._survivors(batch):
                is_candidate[left] = is_candidate[right] = True
            yield batch.filter(is_candidate)

    def _verify(self, batches: Batches) -> Batches:
        """Compare the full shingle sets of remaining pairs, skipping pairs already connected."""
        for batch in _rebatch_by_tile(batches, _TEXTS_AT_ONCE):
            shingle_sets = ShingleSets(self.similarity, batch["text"].to_pylist())
            union_find = _UnionFind()
            ids = batch["doc_id"].to_pylist()
            components = batch["component_id"].to_pylist()
            edges = []
            for left, right in self._survivors(batch):
                for i, j in zip(left.tolist(), right.tolist()):
                    roots = union_find.root(components[i]), union_find.root(
                        components[j]
                    )
                    if roots[0] != roots[1] and shingle_sets.similar(i, j):
                        union_find[max(roots)] = min(roots)
                        edges.append({"doc_id": ids[i], "other_id": ids[j]})
            yield pa.RecordBatch.from_pylist(edges, _EDGE_SCHEMA)

    def _survivors(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of cross-component pairs that pass the signature test, best match first."""
        tile_keys = [batch[name].to_numpy() for name in _TILE_KEYS]
        components = batch["component_id"].to_numpy()
        sizes = batch["n_shingles"].to_numpy()
        signatures = byte_rows(batch["signature"], self.similarity.signature_bytes)
        # Pair each row with earlier rows in its own block (single-block tile) or the other block.
        tile_starts = run_starts(*tile_keys)
        block_starts = run_starts(*tile_keys, batch["block"].to_numpy())
        stops = np.where(
            tile_keys[1] == tile_keys[2], np.arange(len(batch)), block_starts
        )
        for pairs in _iter_pair_batches(tile_starts, stops - tile_starts):
            pairs = pairs[:, components[pairs[0]] != components[pairs[1]]]
            passing_indices, matches = self.similarity.survivors(
                signatures, sizes, *pairs
            )
            pairs = pairs[:, passing_indices[np.argsort(-matches, kind="stable")]]
            if self.banded:
                is_first_bucket = self.similarity.is_first_shared(
                    tile_keys[0][pairs[0]], *signatures[pairs]
                )
                pairs = pairs[:, is_first_bucket]
            yield pairs


class _UnionFind(dict):
    """Disjoint-set forest that maps each non-root element to its parent."""

    def root(self, element: int) -> int:
        """Find the root of an element's set, using path halving to speed up later lookups."""
        while element in self:
            parent = self[element]
            self[element] = self.get(parent, parent)
            element = self[element]
        return element


def _map_tiles(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    sorted_df = df.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, desc("block"), "doc_id"
    )
    return map_batches(sorted_df, func, schema)


def _rebatch_by_tile(batches: Batches, batch_size: int) -> Batches:
    """Regroup sorted rows into batches of about ``batch_size`` rows, aligned to tile boundaries."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), batch_size):
            combined = pa.concat_batches([*pending, batch.slice(start, batch_size)])
            last_tile_start = run_starts(
                *(combined[name].to_numpy() for name in _TILE_KEYS)
            )[-1]
            if last_tile_start:
                yield combined.slice(0, last_tile_start)
            pending = [combined.slice(last_tile_start)]
    yield from pending


def _iter_pair_batches(starts: np.ndarray, counts: np.ndarray) -> Iterator[np.ndarray]:
    """Pair each row ``i`` with ``counts[i]`` rows starting at ``starts[i]``, in bounded batches."""
    batch_starts = np.flatnonzero(is_run_start(np.cumsum(counts) // _PAIR_BATCH_SIZE))
    for rows in np.split(np.arange(len(counts)), batch_starts[1:]):
        yield np.array(
            [np.repeat(rows, counts[rows]), concat_ranges(starts[rows], counts[rows])]
        )
