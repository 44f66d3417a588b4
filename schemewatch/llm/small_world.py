"""A hierarchical navigable small-world (HNSW) graph over one shard of unit vectors (Malkov and Yashunin, 2018).

Inserts and searches are batched so that every step is vectorised. The input must be in random order, which lets each
layer hold a prefix of the nodes, with node 0 as the entry point.

Near-duplicates would fill each other's neighbour lists and trap searches. To avoid this, a vector that finds a node
within the duplicate threshold becomes a *member* of that node instead of a new node.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

DEGREE = 16
BUILD_BEAM = 40
_NO_NEIGHBOUR = -1
_MAX_WORKING_VALUES = 2**22
_MAX_BATCH_SIZE = 1024


class Beam(NamedTuple):
    """One row of nodes per query, nearest first, padded with _NO_NEIGHBOUR and a cosine of -inf."""

    nodes: np.ndarray
    cosines: np.ndarray

    def joined(self, other: "Beam") -> "Beam":
        return Beam(
            *(
                np.concatenate(arrays, axis=1)
                for arrays in zip(self, other, strict=True)
            )
        )

    def best(self, beam_width: int) -> "Beam":
        order = np.argsort(-self.cosines, axis=1)[:, :beam_width]
        nodes, cosines = (np.take_along_axis(array, order, axis=1) for array in self)
        return Beam(np.where(cosines > -np.inf, nodes, _NO_NEIGHBOUR), cosines)


def batch_slices(count: int, values_per_item: int) -> Iterator[slice]:
    """Split `count` items into batches to limit the size of the working arrays."""
    batch_size = max(_MAX_WORKING_VALUES // max(values_per_item, 1), 1)
    return (
        slice(start, min(start + batch_size, count))
        for start in range(0, count, batch_size)
    )


def _search_layer(
    points: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    entry_points: Beam,
    beam_width: int,
) -> Beam:
    """Run beam search on one layer, expanding each query's nearest unexpanded node until none remain."""
    padding = Beam(
        np.full((len(queries), beam_width), _NO_NEIGHBOUR),
        np.full((len(queries), beam_width), -np.inf, np.float32),
    )
    result = entry_points.joined(padding).best(beam_width)
    nodes, cosines = (array.copy() for array in result)
    active, pending = np.arange(len(queries)), nodes != _NO_NEIGHBOUR
    # The extra last column is indexed by the _NO_NEIGHBOUR sentinel.
    visited = np.zeros((len(queries), len(adjacency) + 1), bool)
    visited[active[:, None], nodes] = visited[:, _NO_NEIGHBOUR] = True
    while len(active):
        rows = np.arange(len(active))
        nearest = pending.argmax(axis=1)
        pending[rows, nearest] = False
        neighbours = adjacency[nodes[rows, nearest]]
        unvisited = ~visited[active[:, None], neighbours]
        visited[active[:, None], neighbours] = True
        scores = np.where(
            unvisited,
            (points.take(neighbours, axis=0) @ queries[active, :, None])[..., 0],
            -np.inf,
        )
        merged = [
            np.hstack(arrays)
            for arrays in ((nodes, neighbours), (cosines, scores), (pending, unvisited))
        ]
        order = (
            np.argsort(-merged[1], axis=1)[:, :beam_width]
            + rows[:, None] * merged[1].shape[1]
        )
        nodes, cosines, pending = (array.take(order) for array in merged)
        if (done := ~pending.any(axis=1)).any():
            result.nodes[active[done]], result.cosines[active[done]] = (
                nodes[done],
                cosines[done],
            )
            active, nodes, cosines, pending = (
                array[~done] for array in (active, nodes, cosines, pending)
            )
    return result.best(beam_width)


def _select_diverse_neighbours(
    points: np.ndarray, candidates: Beam, count: int
) -> np.ndarray:
    """Select `count` neighbours, preferring those closer to the node than to any previously selected neighbour."""
    selected = candidates.nodes != _NO_NEIGHBOUR
    for batch in batch_slices(
        len(selected), selected.shape[1] * (selected.shape[1] + points.shape[1])
    ):
        vectors = points[candidates.nodes[batch]]
        prune_mask = (
            vectors @ vectors.transpose(0, 2, 1) > candidates.cosines[batch, None, :]
        )
        for rank in range(selected.shape[1] - 1):
            selected[batch, rank + 1 :] &= ~(
                selected[batch, rank, None] & prune_mask[:, rank, rank + 1 :]
            )
    return np.take_along_axis(
        candidates.nodes,
        np.argsort(~selected, axis=1, kind="stable")[:, :count],
        axis=1,
    )


def _connect_nodes(
    points: np.ndarray, adjacency: np.ndarray, nodes: np.ndarray, candidates: Beam
) -> None:
    """Add bidirectional edges between new nodes and their neighbours, pruning any neighbour list that overflows."""
    selected = _select_diverse_neighbours(points, candidates, DEGREE)
    adjacency[nodes, : selected.shape[1]] = selected
    sources = np.repeat(nodes, selected.shape[1])
    targets = selected.ravel()
    missing = np.flatnonzero(
        (targets != _NO_NEIGHBOUR)
        & (adjacency[targets] != sources[:, None]).all(axis=1)
    )
    missing = missing[np.argsort(targets[missing], kind="stable")]
    unique_targets, group_starts, row = np.unique(
        targets[missing], return_index=True, return_inverse=True
    )
    slot = np.arange(len(missing)) - group_starts[row]
    max_degree = adjacency.shape[1]
    incoming = np.full((len(unique_targets), DEGREE), _NO_NEIGHBOUR)
    incoming[row[slot < DEGREE], slot[slot < DEGREE]] = sources[missing[slot < DEGREE]]

    for batch in batch_slices(
        len(unique_targets), (max_degree + DEGREE) * points.shape[1]
    ):
        neighbours = np.hstack([adjacency[unique_targets[batch]], incoming[batch]])
        cosines = np.where(
            neighbours != _NO_NEIGHBOUR,
            (points[neighbours] @ points[unique_targets[batch], :, None])[..., 0],
            -np.inf,
        )
        neighbours, cosines = Beam(neighbours, cosines).best(max_degree + DEGREE)
        overflows = neighbours[:, max_degree] != _NO_NEIGHBOUR
        neighbours[overflows, :max_degree] = _select_diverse_neighbours(
            points, Beam(neighbours[overflows], cosines[overflows]), max_degree
        )
        adjacency[unique_targets[batch]] = neighbours[:, :max_degree]


class HnswGraph(NamedTuple):
    """The node vectors and each layer's adjacency lists, bottom layer first."""

    points: np.ndarray
    layers: list[np.ndarray]

    def _descend(
        self, queries: np.ndarray, beam_width: int, beam_layer_count: int = 1
    ) -> list[Beam]:
        """Return each layer's beam, bottom first. Layers above the lowest `beam_layer_count` use a width of 1."""
        beams = [Beam(np.zeros((len(queries), 1), int), queries @ self.points[:1].T)]
        for level, adjacency in reversed(list(enumerate(self.layers))):
            beams.append(
                _search_layer(
                    self.points,
                    adjacency,
                    queries,
                    beams[-1],
                    beam_width if level < beam_layer_count else 1,
                )
            )
        return beams[:0:-1]

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> Iterator[tuple[slice, Beam]]:
        """Yield the `beam_width` approximate nearest nodes for each query, one batch at a time."""
        for batch in batch_slices(
            len(queries),
            max(2 * DEGREE * queries.shape[1], len(self.points) // 4, 8 * beam_width),
        ):
            yield batch, self._descend(queries[batch].astype(np.float32), beam_width)[0]


def _find_duplicate_representatives(
    cosines: np.ndarray, duplicate_threshold: float
) -> np.ndarray:
    """Map each vector in a batch to an earlier near-duplicate that is its own representative, or else to itself."""
    representatives = np.arange(len(cosines))
    is_duplicate = np.triu(cosines >= duplicate_threshold, 1)
    for row in np.flatnonzero(is_duplicate.any(axis=1)):
        if representatives[row] == row:
            representatives[is_duplicate[row]] = row
    return representatives


def build_graph(
    vectors: np.ndarray, duplicate_threshold: float
) -> tuple[list[np.ndarray], np.ndarray]:
    """Build the graph and return its layers and each vector's node. A node uses the vector of its first member."""
    vectors = vectors.astype(np.float32)
    capacities = [len(vectors)]
    while capacities[-1] >= 2 * DEGREE:
        capacities.append(capacities[-1] // DEGREE)
    layers = [
        np.full((size, DEGREE * (1 if level else 2)), _NO_NEIGHBOUR, np.int32)
        for level, size in enumerate(capacities)
    ]
    graph = HnswGraph(vectors.copy(), layers)
    node_of = np.zeros(len(vectors), np.int32)

    inserted_count = node_count = 1
    while inserted_count < len(vectors):
        batch = np.arange(
            inserted_count,
            min(
                inserted_count
                + min(max(inserted_count // 2, 2 * DEGREE), _MAX_BATCH_SIZE),
                len(vectors),
            ),
        )
        insert_layer_count = sum(size > node_count for size in capacities)
        beams = graph._descend(vectors[batch], BUILD_BEAM, insert_layer_count)
        node_of[batch] = beams[0].nodes[:, 0]
        unmatched = np.flatnonzero(beams[0].cosines[:, 0] < duplicate_threshold)
        pairwise_cosines = vectors[batch[unmatched]] @ vectors[batch[unmatched]].T
        representatives, inverse = np.unique(
            _find_duplicate_representatives(pairwise_cosines, duplicate_threshold),
            return_inverse=True,
        )
        nodes = node_count + np.arange(len(representatives))
        node_of[batch[unmatched]], graph.points[nodes] = (
            nodes[inverse],
            vectors[batch[unmatched[representatives]]],
        )

        # Graph search cannot find nodes from the same batch, so add them as candidates directly.
        np.fill_diagonal(pairwise_cosines, -np.inf)
        for adjacency, beam in zip(layers[:insert_layer_count], beams, strict=False):
            layer_nodes, rows = (
                nodes[nodes < len(adjacency)],
                representatives[nodes < len(adjacency)],
            )
            batch_candidates = Beam(
                np.broadcast_to(layer_nodes, (len(layer_nodes), len(layer_nodes))),
                pairwise_cosines[np.ix_(rows, rows)],
            )
            graph_candidates = Beam(*(array[unmatched[rows]] for array in beam))
            _connect_nodes(
                graph.points,
                adjacency,
                layer_nodes,
                graph_candidates.joined(batch_candidates).best(BUILD_BEAM),
            )
        inserted_count, node_count = inserted_count + len(batch), node_count + len(
            nodes
        )
    return [adjacency[:node_count] for adjacency in layers], node_of
