"""A hierarchical navigable small-world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Similarity is the inner product. Nodes must be in random order, so that layer *l* can simply hold
the first ``n / degree ** l`` nodes, with node 0 as the entry point of every search. Each layer is a
flat array with a fixed number of neighbour slots per node, so searches can be vectorized.
"""

from typing import NamedTuple

import numpy as np

from tillscope.operators.arrays import (
    concat_ranges,
    find_run_starts,
    register_pickle_by_value,
)

NO_NODE = -1

# Probe recall must exceed the overall recall target of 0.9 to allow for sampling error.
_PROBES, _PROBE_RECALL = 256, 0.95

_SEARCH_BATCH_SIZE = 512
_EXPANDED_PER_STEP = 4
_MAX_VALUES_IN_MEMORY = 1 << 18


class SearchResults(NamedTuple):
    """One row per query, sorted nearest first and padded with ``NO_NODE`` at a score of ``-inf``."""

    nodes: np.ndarray
    scores: np.ndarray


class Graph(NamedTuple):
    """An HNSW graph. ``layers[l][node]`` lists a node's neighbours; ``layers[0]`` has all nodes."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, neighbours: np.ndarray, degree: int
    ) -> "Graph":
        shapes = _compute_layer_shapes(len(vectors), degree)
        flat_layers = np.split(neighbours, np.cumsum(np.prod(shapes, axis=1))[:-1])
        return cls(vectors, list(map(np.reshape, flat_layers, shapes)))

    def flat(self) -> np.ndarray:
        return np.concatenate([layer.reshape(-1) for layer in self.layers])

    def nearest(
        self, queries: np.ndarray, k: int, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query indices and nodes for the approximate top ``k``, including ties."""
        beam = self.sufficient_beam(queries, k, beam)
        pairs = []
        for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
            results = self.search(queries[start : start + _SEARCH_BATCH_SIZE], beam)
            is_top_k = (results.nodes != NO_NODE) & (
                results.scores >= results.scores[:, k - 1, None]
            )
            pairs.append((start + np.nonzero(is_top_k)[0], results.nodes[is_top_k]))
        return tuple(map(np.concatenate, zip(*pairs, strict=True)))

    def sufficient_beam(self, queries: np.ndarray, k: int, beam: int) -> int:
        """Increase the beam width until a sample of the queries reaches the target recall@k.

        The required width depends on the number of nodes, their dimension and how they cluster, so
        recall is measured against brute force. A beam that holds every node gives exact results.
        """
        beam = max(beam, k)
        if beam >= len(self.vectors):
            return beam
        probes = queries[np.random.default_rng(0).permutation(len(queries))[:_PROBES]]
        kth_scores = np.array(
            [np.partition(self.vectors @ probe, -k)[-k] for probe in probes]
        )
        # A node that ties with the true k-th neighbour, within rounding error, counts as a hit.
        kth_scores -= 1e-9 * np.abs(kth_scores)
        while beam < len(self.vectors):
            is_hit = self.search(probes, beam).scores[:, :k] >= kth_scores[:, None]
            if is_hit.mean() >= _PROBE_RECALL:
                break
            beam = min(beam + (beam + 1) // 2, len(self.vectors))
        return beam

    def search(self, queries: np.ndarray, beam: int) -> SearchResults:
        """Search the layers top-down and return the ``beam`` nearest nodes found per query."""
        results = []
        for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
            batch = queries[start : start + _SEARCH_BATCH_SIZE]
            entry_points = self._enter(batch)
            for layer in self.layers[:0:-1]:
                entry_points = self._walk(layer, batch, entry_points, 1)
            results.append(self._walk(self.layers[0], batch, entry_points, beam))
        return SearchResults(*map(np.concatenate, zip(*results, strict=True)))

    def insert(self, new_nodes: np.ndarray, degree: int, beam: int) -> None:
        """Link a batch of new nodes to existing nodes on each layer they belong to."""
        queries = self.vectors[new_nodes]
        candidates = self._enter(queries)
        for layer in reversed(self.layers):
            in_layer = new_nodes < len(layer)
            candidates = self._walk(
                layer, queries, candidates, beam if in_layer.any() else 1
            )
            if in_layer.any():
                neighbours = self._diverse(
                    new_nodes[in_layer], candidates.nodes[in_layer], degree
                )
                layer[new_nodes[in_layer], : neighbours.shape[1]] = neighbours
                self._link_back(layer, new_nodes[in_layer], neighbours)

    def _enter(self, queries: np.ndarray) -> SearchResults:
        return SearchResults(
            np.zeros((len(queries), 1), np.int32), queries @ self.vectors[:1].T
        )

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: SearchResults,
        beam: int,
    ) -> SearchResults:
        """Run a beam search on one layer until every node in each query's beam is expanded."""
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        scores = np.full(nodes.shape, -np.inf)
        (
            nodes[:, : entry_points.nodes.shape[1]],
            scores[:, : entry_points.nodes.shape[1]],
        ) = entry_points
        is_unexpanded = nodes != NO_NODE
        # The extra last column is indexed by the ``NO_NODE`` sentinel.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = visited[np.arange(len(queries))[:, None], nodes] = True

        while len(rows := np.flatnonzero(is_unexpanded.any(axis=1))):
            candidates = []
            for _ in range(min(_EXPANDED_PER_STEP, beam)):
                best = is_unexpanded[rows].argmax(axis=1)
                is_unexpanded[rows, best] = False
                neighbours = layer[nodes[rows, best]]
                candidates.append(
                    np.where(visited[rows[:, None], neighbours], NO_NODE, neighbours)
                )
                visited[rows[:, None], neighbours] = True
            candidates = np.hstack(candidates)
            is_new = candidates != NO_NODE
            candidate_scores = np.full(candidates.shape, -np.inf)
            query_indices = np.repeat(rows, is_new.sum(axis=1))
            candidate_scores[is_new] = self._products(
                queries, query_indices, candidates[is_new]
            )

            order = np.argsort(
                -np.hstack([scores[rows], candidate_scores]), kind="stable"
            )[:, :beam]
            for current, added in (
                (nodes, candidates),
                (scores, candidate_scores),
                (is_unexpanded, is_new),
            ):
                current[rows] = np.take_along_axis(
                    np.hstack([current[rows], added]), order, axis=1
                )
        return SearchResults(nodes, scores)

    def _products(
        self, queries: np.ndarray, query_indices: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        products = np.empty(len(nodes))
        chunk_size = _MAX_VALUES_IN_MEMORY // (8 * queries.shape[1]) + 1
        for start in range(0, len(nodes), chunk_size):
            chunk = slice(start, start + chunk_size)
            pairs = queries.take(query_indices[chunk], axis=0), self.vectors.take(
                nodes[chunk], axis=0
            )
            products[chunk] = np.vecdot(*pairs)
        return products

    def _diverse(
        self, base_nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select each base node's neighbours with the HNSW diversity heuristic.

        Candidates are considered nearest first. A candidate is pruned if it is closer to an already
        selected one than to the base node. The nearest pruned candidates fill any remaining slots.
        """
        neighbours = []
        chunk_size = (
            _MAX_VALUES_IN_MEMORY // (candidates.shape[1] * self.vectors.shape[1]) + 1
        )
        for start in range(0, len(base_nodes), chunk_size):
            nodes = candidates[start : start + chunk_size]
            candidate_vectors = self.vectors[nodes]
            scores = (
                candidate_vectors
                @ self.vectors[base_nodes[start : start + chunk_size], :, None]
            )[..., 0]
            scores[nodes == NO_NODE] = -np.inf
            is_diverse = (
                candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
                <= scores[:, None, :]
            )

            rows = np.arange(len(nodes))
            is_eligible = nodes != NO_NODE
            is_selected = np.zeros_like(is_eligible)
            for _ in range(max_neighbours):
                best = np.where(is_eligible, scores, -np.inf).argmax(axis=1)
                is_selected[rows, best] |= is_eligible[rows, best]
                is_eligible &= is_diverse[rows, best]
                is_eligible[rows, best] = False
            order = np.lexsort((-scores, ~is_selected))[:, :max_neighbours]
            neighbours.append(np.take_along_axis(nodes, order, axis=1))
        return np.concatenate(neighbours)

    def _link_back(
        self, layer: np.ndarray, new_nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges to the new nodes, pruning any neighbour list that overflows."""
        rows, _ = edge_indices = np.nonzero(neighbours != NO_NODE)
        order = np.argsort(neighbours[edge_indices], kind="stable")
        targets = neighbours[edge_indices][order]
        sources = new_nodes[rows[order]]
        edge_ranks = concat_ranges(
            0, np.diff(find_run_starts(targets), append=len(targets))
        )
        edges_per_round = neighbours.shape[1]
        rounds, slots = np.divmod(edge_ranks, edges_per_round)
        for round_index in range(rounds.max() + 1):
            in_round = rounds == round_index
            base_nodes, base_indices = np.unique(targets[in_round], return_inverse=True)
            candidates = np.full((len(base_nodes), edges_per_round), NO_NODE, np.int32)
            candidates[base_indices, slots[in_round]] = sources[in_round]
            merged = -np.sort(-np.hstack([layer[base_nodes], candidates]))
            overflows = merged[:, layer.shape[1]] != NO_NODE
            layer[base_nodes] = merged[:, : layer.shape[1]]
            if overflows.any():
                nodes_to_prune = base_nodes[overflows]
                layer[nodes_to_prune] = self._diverse(
                    nodes_to_prune, merged[overflows], layer.shape[1]
                )


def build_graph(vectors: np.ndarray, degree: int, beam: int) -> Graph:
    """Build the graph by inserting vectors in batches that are small relative to its current size."""
    shapes = _compute_layer_shapes(len(vectors), degree)
    base_layer, *upper_layers = (np.full(shape, NO_NODE, np.int32) for shape in shapes)
    graph = Graph(vectors, [base_layer[:, :-1], *upper_layers])
    n_inserted = 1
    while n_inserted < len(vectors):
        batch_size = min(
            n_inserted // 4 + 1, _SEARCH_BATCH_SIZE, len(vectors) - n_inserted
        )
        graph.insert(np.arange(n_inserted, n_inserted + batch_size), degree, beam)
        n_inserted += batch_size
    # Pruning can remove a node's last incoming edge, so add a ring to keep every node reachable.
    successors = np.roll(np.arange(len(vectors)), -1)
    base_layer[:, -1] = np.where(
        (base_layer == successors[:, None]).any(axis=1), NO_NODE, successors
    )
    return Graph(vectors, [base_layer, *upper_layers])


def _compute_layer_shapes(n_nodes: int, degree: int) -> list[tuple[int, int]]:
    shapes = [(n_nodes, 2 * degree + 1)]
    while (n_nodes := n_nodes // degree) > 1:
        shapes.append((n_nodes, degree))
    return shapes


register_pickle_by_value(__name__)
