"""Near-duplicate detection with MinHash LSH, a sequential signature test and exact verification.

Duplicate groups are the connected components of the similarity graph. Pairs that are already
connected need no comparison, so candidates are generated in two passes:

1. Compare each document with a few pivots from its buckets. This connects even very large groups
   in linear time.
2. In buckets that still span multiple components, compare all pairs except those within the
   largest component.

Texts that only share a passage create hot buckets without being similar. Before the second pass,
texts with too many unshared shingles to reach the threshold are pruned from those buckets.

Each step is materialized in the shared folder.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from crewledger.llm.arrays import is_run_start, byte_rows, run_starts
from crewledger.llm.clusters import EDGES_PER_TASK, find_clusters
from crewledger.llm.minhash import Similarity
from crewledger.llm.slices import map_texts, to_utf8_bytes
from crewledger.llm.texts import filter_by_id, join_by_doc_id
from crewledger.llm.tiles import TileLinker
from crewledger.operators.ranking import top_per_key
from crewledger.operators.skew import salted_join
from crewledger.storage.workspace import materialize
from crewledger.tasks import Batches, map_batches

# A text's weight increases by one per this many shingles, which bounds memory use per block.
_SHINGLES_PER_WEIGHT = 2000
# Pivots compared with each document in the first pass. The second pass finds any missed links.
_PIVOTS = 2

_SKETCH_TYPE = pa.struct({"n_shingles": pa.int64(), "signature": pa.binary()})
_DEDUPED_SKETCH_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("other_id", pa.int64()), *_SKETCH_TYPE]
)
_BUCKET_MEMBER_SCHEMA = pa.schema(
    dict.fromkeys(("bucket", "doc_id", "weight"), pa.int64())
)


def near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_size: int = 512,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id reachable through similar pairs, and that document is kept.
    ``block_size`` and ``links_per_task`` only partition the work and never affect the result.

    Texts without words, including null and empty texts, are never linked. Rows with a null id are
    never linked either, and are kept. Rows that share an id count as one document, linked through
    any of their texts. Texts are never truncated. Empty input returns an empty result.
    """
    sketches = materialize(_compute_sketches(documents, similarity))
    deduped = materialize(_deduplicate_sketches(sketches))
    representatives = deduped.where(col("other_id").isNull())
    members = materialize(_bucket_members(representatives, similarity, block_size))

    pivot_edges = TileLinker(similarity, banded=False).links(
        _pivot_tiles(members), representatives, documents
    )
    labelled = _with_components(members, find_clusters(pivot_edges, links_per_task))
    tiles = _bucket_tiles(
        _prune_hot_buckets(labelled, documents, similarity, block_size), block_size
    )
    bucket_edges = TileLinker(similarity, banded=True).links(
        tiles, representatives, documents
    )

    edges = (
        deduped.select("doc_id", "other_id")
        .dropna()
        .union(pivot_edges)
        .union(bucket_edges)
    )
    shingle_counts = sketches.select("doc_id", "n_shingles")
    clustered = _with_components(shingle_counts, find_clusters(edges, links_per_task))
    return clustered.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the documents kept by ``near_duplicates``, with all their columns.

    If multiple rows share an id, only the one with the longest text is kept.
    """
    id_counts = (
        near_duplicates(documents, similarity)
        .groupBy("doc_id", "kept")
        .count()
        .dropna()
    )
    duplicate_ids = materialize(id_counts.where(~col("kept") | (col("count") > 1)))
    repeated = join_by_doc_id(documents, duplicate_ids.where("kept").select("doc_id"))
    longest = top_per_key(
        repeated, ["doc_id"], [length("row.text").desc(), to_json("row")]
    )
    return filter_by_id(documents, duplicate_ids, "anti").union(longest.select("row.*"))


def _compute_sketches(documents: DataFrame, similarity: Similarity) -> DataFrame:
    def sketch_texts(texts: list[bytes]) -> pa.Array:
        sizes, signatures = similarity.sketch(texts)
        return pa.array(zip(sizes.tolist(), map(bytes, signatures)), _SKETCH_TYPE)

    # Use small slices so the data stays in the CPU cache across all permutations.
    sketch_col = map_texts(
        documents.sparkSession,
        "text",
        sketch_texts,
        _SKETCH_TYPE,
        slice_bytes=512 << 10,
    )
    digest = unhex(sha2(to_utf8_bytes("text"), 256))
    return documents.select(
        col("doc_id").cast("long"), digest.alias("digest"), sketch_col.alias("sketch")
    ).select("doc_id", "digest", "sketch.*")


def _range_partition_and_sort(df: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort by ``key``, including the id to spread hot keys across tasks."""
    return df.repartitionByRange(key, "doc_id").sortWithinPartitions(key, "doc_id")


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Link exact duplicates to their first occurrence via ``other_id`` and null their signatures.

    A group that spans batches keeps one signature per batch. Those are linked later, like any other
    near duplicates.
    """

    def deduplicate_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            first_indices = run_starts(batch["digest"].to_numpy(zero_copy_only=False))
            is_duplicate = first_indices != np.arange(len(batch))
            other_ids = batch["doc_id"].take(
                pa.array(first_indices, mask=~is_duplicate)
            )
            signatures = batch["signature"].take(
                pa.array(first_indices, mask=is_duplicate)
            )
            columns = [batch["doc_id"], other_ids, batch["n_shingles"], signatures]
            yield pa.record_batch(columns, schema=_DEDUPED_SKETCH_SCHEMA)

    linkable = sketches.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    return map_batches(
        _range_partition_and_sort(linkable, "digest"),
        deduplicate_batches,
        _DEDUPED_SKETCH_SCHEMA,
    )


def _bucket_members(
    sketches: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    """Return ``(bucket, doc_id, weight, pivot)`` for buckets that may have multiple members."""

    def assign_buckets(batches: Batches) -> Batches:
        for batch in batches:
            buckets = similarity.buckets(
                byte_rows(batch["signature"], similarity.signature_bytes)
            )
            weights = 1 + batch["n_shingles"].to_numpy() // _SHINGLES_PER_WEIGHT
            member_columns = np.repeat(
                [batch["doc_id"].to_numpy(), weights], similarity.bands, axis=1
            )
            yield pa.record_batch(
                [buckets.ravel(), *member_columns], schema=_BUCKET_MEMBER_SCHEMA
            )

    sorted_members = _range_partition_and_sort(
        map_batches(sketches, assign_buckets, _BUCKET_MEMBER_SCHEMA), "bucket"
    )
    output_schema = _BUCKET_MEMBER_SCHEMA.append(pa.field("pivot", pa.int64()))
    return map_batches(
        sorted_members, partial(_choose_pivots, block_size), output_schema
    )


def _choose_pivots(block_size: int, batches: Batches) -> Batches:
    """Split each bucket into segments and use the first member of each segment as its pivot.

    Segment boundaries differ between bands, so a large group's segments overlap and get connected.
    """
    for batch in filter(len, batches):
        buckets = batch["bucket"].to_numpy()
        segments = np.cumsum(batch["weight"]) // block_size
        pivots = batch["doc_id"].take(run_starts(buckets, segments))
        # Most buckets are singletons. Keep those at batch boundaries, which may span batches.
        is_bucket_start = is_run_start(buckets)
        is_singleton = np.zeros(len(batch), bool)
        is_singleton[1:-1] = is_bucket_start[1:-1] & is_bucket_start[2:]
        yield batch.append_column("pivot", pivots).filter(~is_singleton)


def _pivot_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per pivot, pairing it with each member once even if multiple bands match.

    Members of larger groups have more candidate pivots across bands. The smallest ids are
    sufficient, because those pivots are in turn compared with smaller ones.
    """
    smallest_pivots = F.slice(sort_array(collect_set("pivot")), 1, _PIVOTS)
    self_pivot = collect_set(when(col("pivot") == col("doc_id"), col("pivot")))
    pivots = members.groupBy("doc_id").agg(
        array_union(smallest_pivots, self_pivot).alias("pivots")
    )
    tile_columns = {
        "block": (col("doc_id") == col("bucket")).cast("int"),
        "low_block": lit(0),
        "high_block": lit(1),
        "component_id": col("doc_id"),
    }
    return pivots.select("doc_id", explode("pivots").alias("bucket")).withColumns(
        tile_columns
    )


def _multi_component_buckets(members: DataFrame, block_size: int) -> DataFrame:
    """Return multi-component buckets, with block counts for the ``largest`` and for the rest."""

    def count_blocks(weight: Column) -> Column:
        return ceil(weight / block_size).cast("int")

    return (
        members.groupBy("bucket", "component_id")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max(struct("weight", "component_id"))["component_id"].alias("largest"),
            count_blocks(F.max("weight")).alias("n_inner"),
            count_blocks(F.sum("weight") - F.max("weight")).alias("n_outer"),
        )
        .where(col("n_outer") > 0)
    )


def _prune_hot_buckets(
    members: DataFrame, documents: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    """Remove hot-bucket members that cannot match another component in those buckets.

    A bucket is hot if it has multiple outer blocks, so its tile count grows quadratically.
    """
    hot_buckets = materialize(
        _multi_component_buckets(members, block_size)
        .where("n_outer > 1")
        .select("bucket")
    )
    if hot_buckets.isEmpty():
        return members
    hot_members = materialize(
        salted_join(members, hot_buckets, ["bucket"], ["doc_id"], "semi")
    )
    components = hot_members.select("doc_id", "component_id").distinct()
    candidate_ids = materialize(
        _filter_by_shingle_overlap(components, documents, similarity)
    )
    other_members = salted_join(members, hot_buckets, ["bucket"], ["doc_id"], "anti")
    return materialize(
        other_members.unionByName(filter_by_id(hot_members, candidate_ids))
    )


def _filter_by_shingle_overlap(
    components: DataFrame, documents: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ids of texts whose fraction of shingles found in other components meets the threshold.

    Both texts of a similar pair satisfy this, because their union is no smaller than either set.
    """
    hash_list_type = pa.list_(pa.int64())

    def hash_shingles(texts: list[bytes]) -> pa.Array:
        return pa.array(similarity.hashed_sets(texts), hash_list_type)

    texts = join_by_doc_id(documents.select("doc_id", "text"), components)
    shingle_sets = texts.select("component_id", "row.*").select(
        "doc_id",
        "component_id",
        map_texts(documents.sparkSession, "text", hash_shingles, hash_list_type).alias(
            "shingles"
        ),
    )
    sets_with_size = materialize(shingle_sets).withColumn("size", size("shingles"))
    shingles = sets_with_size.select(
        "doc_id", "component_id", "size", explode("shingles").alias("hash")
    )
    shared_hashes = (
        shingles.groupBy("hash")
        .agg((F.min("component_id") < F.max("component_id")).alias("is_shared"))
        .where("is_shared")
    )
    return (
        salted_join(shingles, shared_hashes, ["hash"], ["doc_id"], "semi")
        .groupBy("doc_id", "size")
        .count()
        .where(similarity.reached(col("count"), col("size").cast("long")))
        .select("doc_id")
    )


def _bucket_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles for buckets that span multiple components.

    A bucket's largest component goes into *inner* blocks, which are never compared with each other.
    The cost of a large near-duplicate group is therefore linear rather than quadratic in its size.
    """
    bucket_stats = _multi_component_buckets(members, block_size)
    n_inner = col("n_inner")
    n_outer = col("n_outer")
    id_hash = F.hash("doc_id")
    in_largest = col("component_id") == col("largest")
    block = when(in_largest, n_outer + pmod(id_hash, n_inner)).otherwise(
        pmod(id_hash, n_outer)
    )
    partner_blocks = sequence(
        lit(0), when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    block_pair = {
        "low_block": least("block", "partner"),
        "high_block": greatest("block", "partner"),
    }
    return (
        salted_join(members, bucket_stats, ["bucket"], ["doc_id"])
        .withColumns({"block": block, "partner": explode(partner_blocks)})
        .withColumns(block_pair)
        .select("doc_id", "bucket", "block", *block_pair, "component_id")
    )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    component_id = coalesce("component_id", "doc_id").alias("component_id")
    return join_by_doc_id(df, components, "left").select("row.*", component_id)
