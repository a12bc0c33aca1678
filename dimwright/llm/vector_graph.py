"""A flat proximity graph over one shard of unit vectors, built and searched in batches.

This is the Vamana graph of Subramanya et al., "DiskANN" (2019). A graph is stored as a matrix with
one adjacency list per row, padded with -1.
"""

from __future__ import annotations

import numpy as np

from dimwright.llm.arrays import find_runs

ALPHA = 1.2
"""A candidate is pruned if a selected neighbour is closer to it than the node is by this factor."""

_NODE_BATCH_SIZE = 256
# A beam entry is an int64 that sorts by distance: 32 distance bits, 31 node bits, 1 "open" bit.
_EMPTY_ENTRY = np.int64(2**63 - 2)


def find_medoid(vectors: np.ndarray) -> int:
    """Return the node with the highest total cosine similarity to all nodes."""
    return int((vectors @ vectors.sum(axis=0)).argmax())


def _cosine_similarities(
    vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return each query's cosine similarity to its row of nodes, with -inf for -1 padding."""
    return np.where(
        nodes < 0, -np.inf, (vectors.take(nodes, axis=0) @ queries[:, :, None])[..., 0]
    )


def _encode_beam_entries(
    vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Encode each query's row of nodes as beam entries. Positive floats sort by bit pattern."""
    cosines = (vectors.take(nodes, axis=0) @ queries[:, :, None])[..., 0]
    distances = (2 - cosines).astype(np.float32).view(np.int32).astype(np.int64)
    return np.where(nodes < 0, _EMPTY_ENTRY, distances << 32 | nodes << 1 | 1)


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return entries << 32 >> 33


def greedy_search(
    vectors: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, beam: int
) -> np.ndarray:
    """Return the ``beam`` nearest nodes found for each query by best-first beam search."""
    entries = np.full((len(queries), beam), _EMPTY_ENTRY)
    entries[:, :1] = _encode_beam_entries(
        vectors, queries, np.full((len(queries), 1), start)
    )
    # Each query has a flag for -1 and for every node. ORing a visited node with its flag gives -1.
    visited = np.zeros(len(queries) * (1 + len(vectors)), np.int8)
    query_offsets = np.arange(1, len(visited), 1 + len(vectors))[:, None]
    visited[query_offsets + [-1, start]] = -1
    while len(active := np.flatnonzero((is_open := entries & 1 > 0).any(axis=1))):
        slot = is_open[active].argmax(axis=1)
        entries[active, slot] -= 1
        neighbours = graph[_decode_node_ids(entries[active, slot])]
        flag_idx = query_offsets[active] + neighbours
        candidates = _encode_beam_entries(
            vectors, queries[active], neighbours | visited[flag_idx]
        )
        visited[flag_idx] = -1
        entries[active] = np.sort(np.hstack([entries[active], candidates]))[:, :beam]
    return _decode_node_ids(entries)


def robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Select each node's nearest candidates, skipping any occluded by a selected neighbour."""
    row = np.arange(len(nodes))
    cosines = _cosine_similarities(vectors, vectors[nodes], candidates)
    candidate_vecs = vectors.take(candidates, axis=0)
    # Between unit vectors, the squared distance is 2 * (1 - cosine).
    occludes = (
        ALPHA**2 * (1 - candidate_vecs @ candidate_vecs.transpose(0, 2, 1))
        < 1 - cosines[:, None, :]
    )
    selected = np.full((len(nodes), degree), -1)
    for rank in range(degree):
        slot = cosines.argmax(axis=1)
        selected[:, rank] = np.where(
            cosines[row, slot] > -np.inf, candidates[row, slot], -1
        )
        cosines[occludes[row, slot]] = -np.inf
        cosines[row, slot] = -np.inf
    return selected


def _set_pruned_neighbours(
    vectors: np.ndarray,
    graph: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
) -> None:
    graph[nodes] = -1
    for offset in range(0, len(nodes), _NODE_BATCH_SIZE):
        batch = slice(offset, offset + _NODE_BATCH_SIZE)
        graph[nodes[batch], :degree] = robust_prune(
            vectors, nodes[batch], candidates[batch], degree
        )


def _add_reverse_edges(
    vectors: np.ndarray, graph: np.ndarray, new_nodes: np.ndarray, degree: int
) -> None:
    """Add reverse edges for new nodes. Rows have spare capacity and are pruned on overflow."""
    rows, slots = np.nonzero(graph[new_nodes] >= 0)
    sources = new_nodes[rows]
    targets = graph[new_nodes[rows], slots]
    order = np.lexsort(
        (-np.einsum("ed,ed->e", vectors[sources], vectors[targets]), targets)
    )
    starts, counts = find_runs(targets[order])
    affected = targets[order][starts]
    row = np.repeat(np.arange(len(starts)), counts)
    slots = np.arange(len(row)) - starts[row] + (graph[affected] >= 0).sum(axis=1)[row]
    padded = np.pad(graph[affected], ((0, 0), (0, degree)), constant_values=-1)
    in_bounds = slots < padded.shape[1]
    padded[row[in_bounds], slots[in_bounds]] = sources[order][in_bounds]
    graph[affected] = padded[:, : graph.shape[1]]
    overflow = padded[:, graph.shape[1]] >= 0
    _set_pruned_neighbours(vectors, graph, affected[overflow], padded[overflow], degree)


def build_graph(vectors: np.ndarray, degree: int, beam: int) -> np.ndarray:
    """Insert the nodes in growing batches: search from the medoid, prune, and add reverse edges."""
    start = find_medoid(vectors)
    pending = np.random.default_rng(0).permutation(
        np.delete(np.arange(len(vectors)), start)
    )
    graph = np.full((len(vectors), degree + degree // 2), -1)
    while len(pending):
        batch_size = min(1 + (len(vectors) - len(pending)) // 2, _NODE_BATCH_SIZE)
        new_nodes = pending[:batch_size]
        pending = pending[batch_size:]
        nearest = greedy_search(vectors, graph, start, vectors[new_nodes], beam)
        _set_pruned_neighbours(vectors, graph, new_nodes, nearest, degree)
        _add_reverse_edges(vectors, graph, new_nodes, degree)
    overflow = np.flatnonzero((graph[:, degree:] >= 0).any(axis=1))
    _set_pruned_neighbours(vectors, graph, overflow, graph[overflow], degree)
    return graph[:, :degree]


class RangeSearch:
    """Cosine similarity range search over a graph whose edges are treated as undirected."""

    def __init__(
        self, vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray, beam: int
    ) -> None:
        self._vectors = vectors
        self._start = find_medoid(vectors)
        self._beam = beam
        n = len(vectors)
        bidirectional = np.concatenate([sources * n + targets, targets * n + sources])
        edges, first_idx = np.unique(bidirectional, return_index=True)
        # Greedy search needs fixed-width rows: outgoing edges first, then reverse edges.
        order = np.lexsort((first_idx >= len(sources), edges // n))
        nodes, self._neighbours = np.divmod(edges[order], n)
        self._first_edges, degrees = find_runs(nodes)
        self._linked = nodes[self._first_edges]
        slots = np.arange(len(nodes)) - np.repeat(self._first_edges, degrees)
        in_bounds = slots < 2 * beam
        self._graph = np.full((n, 2 * beam), -1)
        self._graph[nodes[in_bounds], slots[in_bounds]] = self._neighbours[in_bounds]

    def _next_to(self, frontier: np.ndarray) -> np.ndarray:
        """Return a mask of the frontier's neighbours. Queries are columns, packed 64 per word."""
        n_queries = frontier.shape[1]
        words = np.packbits(
            np.pad(frontier, ((0, 0), (0, -n_queries % 64))), axis=1
        ).view(np.uint64)
        adjacent = np.zeros_like(words)
        adjacent[self._linked] = np.bitwise_or.reduceat(
            words[self._neighbours], self._first_edges
        )
        return np.unpackbits(adjacent.view(np.uint8), axis=1, count=n_queries).view(
            bool
        )

    def around(
        self, queries: np.ndarray, query_nodes: np.ndarray, min_cosine: float
    ) -> np.ndarray:
        """Return a per-query mask of the nodes found with similarity of at least ``min_cosine``.

        A greedy search from the medoid finds the initial matches. The search then expands to the
        neighbours of every match until the frontier is empty, so the number of matches is
        unbounded. A query that is itself a node, given in ``query_nodes``, also expands from there.
        """
        nearest = greedy_search(
            self._vectors, self._graph, self._start, queries, self._beam
        )
        frontier = np.zeros((len(self._vectors) + 1, len(queries)), bool)
        np.put_along_axis(frontier, np.vstack([nearest.T, query_nodes]), True, axis=0)
        frontier = frontier[:-1]
        visited = frontier.copy()
        matches = np.zeros_like(frontier)
        while len(nodes := np.flatnonzero(frontier.any(axis=1))):
            frontier[nodes] &= self._vectors[nodes] @ queries.T >= min_cosine
            matches |= frontier
            frontier = self._next_to(frontier) & ~visited
            visited |= frontier
        return matches.T
