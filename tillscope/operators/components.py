"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from tillscope.operators.arrays import (
    label_components,
    dictionary_encode,
    chunk_by_cost,
    register_pickle_by_value,
)
from tillscope.operators.partitioning import allow_skew_split
from tillscope.schemas import LONG, build_schema
from tillscope.scratch import materialize, stored_step

# Maximum number of edges a task processes at a time when finding local components.
MAX_EDGES_IN_MEMORY = 500_000


@stored_step
def connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return ``node, component`` for every endpoint of the undirected ``edges`` (``src``, ``dst``).

    Two nodes share a ``component``, identified by one of its nodes, if and only if a path connects
    them. Each iteration merges every node into the lowest-hash node that any task can reach from
    it. The hash is reseeded each iteration, so any graph, even a long chain, loses a constant
    fraction of its nodes on average and the number of iterations is logarithmic. The last
    iteration is the one that starts with fewer than ``edges_in_memory`` edges. No task holds more
    than that at once, so the edges of a high-degree node are never gathered in one place.
    """
    merge_mappings = []
    for iteration in count():
        edges = materialize(edges)
        n_full_partitions = edges.count() // edges_in_memory
        coalesced = edges.coalesce(n_full_partitions + 1)
        merge_mappings.append(
            materialize(_find_merge_targets(coalesced, iteration, edges_in_memory))
        )
        if not n_full_partitions:
            break
        edges = _contract_edges(edges, merge_mappings[-1])

    # Compose the mappings in reverse, smallest first, to keep all but the final joins small.
    components = merge_mappings.pop()
    for mapping in reversed(merge_mappings):
        with_roots = mapping.join(
            allow_skew_split(components).toDF("target", "root"), "target", "left"
        )
        components = with_roots.select("node", coalesce("root", "target"))
    return components.toDF("node", "component")


def _find_merge_targets(edges: DataFrame, seed: int, edges_in_memory: int) -> DataFrame:
    """Return ``node, target``, mapping every node to the node it merges into."""

    def find_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_cost(
            batches, lambda batch: np.ones(len(batch)), edges_in_memory
        ):
            yield _find_local_representatives(chunk)

    node_type = edges.schema["src"].dataType
    return (
        edges.withColumns(
            {
                f"{endpoint}_hash": xxhash64(lit(seed), endpoint)
                for endpoint in ("src", "dst")
            }
        )
        .mapInArrow(
            find_candidates,
            build_schema(node=node_type, target=node_type, target_hash=LONG),
        )
        .groupBy("node")
        .agg(min_by("target", "target_hash").alias("target"))
    )


def _find_local_representatives(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-hash node reachable through this chunk of edges."""
    nodes, src, dst = dictionary_encode(edges["src"], edges["dst"])
    hashes = np.empty(len(nodes), np.int64)
    hashes[src], hashes[dst] = edges["src_hash"], edges["dst_hash"]
    hash_order = np.argsort(hashes)
    hash_rank = np.argsort(hash_order)
    nodes = nodes.take(hash_order)
    hashes = hashes[hash_order]
    labels = label_components(len(nodes), hash_rank[src], hash_rank[dst])
    return pa.record_batch(
        {"node": nodes, "target": nodes.take(labels), "target_hash": hashes[labels]}
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each endpoint with its merge target, dropping self-loops and duplicate edges."""
    return (
        edges.join(mapping.toDF("src", "one"), "src")
        .join(mapping.toDF("dst", "other"), "dst")
        .where(col("one") != col("other"))
        .select(
            least("one", "other").alias("src"), greatest("one", "other").alias("dst")
        )
        .distinct()
    )


register_pickle_by_value(__name__)
