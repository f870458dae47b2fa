"""Document clustering using connected components."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crewledger.llm.slices import batch_by_size
from crewledger.operators.components import connected_components
from crewledger.storage.workspace import materialize
from crewledger.tasks import Batches, map_batches

EDGES_PER_TASK = 500_000

_EDGE_SCHEMA = pa.schema({"node": pa.int64(), "other": pa.int64()})


def find_clusters(edges: DataFrame, links_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Return each ``doc_id`` with its ``component_id``, omitting the smallest ID in each component.

    ``edges`` should be materialized, with columns ``(doc_id, other_id)``. Each task first contracts
    ``links_per_task`` edges at a time into star graphs. This preserves the components and reduces
    the number of iterations needed by the distributed algorithm that follows.
    """

    def contract_partition(batches: Batches) -> Batches:
        for chunk in batch_by_size(batches, len, links_per_task):
            endpoints = pa.Table.from_batches(chunk).columns
            yield pa.record_batch(
                list(
                    _contract_to_stars(np.array([col.to_numpy() for col in endpoints]))
                ),
                _EDGE_SCHEMA,
            )

    coalesced = edges.coalesce(max(1, math.ceil(edges.count() / links_per_task)))
    star_edges = map_batches(
        coalesced.select("doc_id", "other_id"), contract_partition, _EDGE_SCHEMA
    )
    components = connected_components(star_edges).toDF("doc_id", "component_id")
    return materialize(components.where("component_id < doc_id"))


def _contract_to_stars(endpoints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the given edges and the smallest node in each one's component."""
    nodes, roots = np.unique(endpoints, return_inverse=True)
    parents = np.arange(len(nodes))
    while roots.size:
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots = parents[roots]
        roots = roots[:, roots[0] != roots[1]]
    return nodes, nodes[parents]
