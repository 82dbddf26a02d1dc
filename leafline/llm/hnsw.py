"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over one shard.

Points arrive in random order, so each layer can be a prefix of the one below. A layer is stored as
one flat array of neighbours, with -1 marking an empty slot. Point 0 is the entry point. Searches
and insertions are vectorised over batches of points to keep the work in numpy.
"""

from dataclasses import dataclass

import numpy as np

_BATCH_SIZE = 128
_EXPANSION_BATCH_SIZE = 4
# Following several paths through the upper layers avoids getting stuck in a dense cluster.
_DESCENT_WIDTH = 16
_BACKLINK_BATCH_SIZE = 8
_CACHE_BLOCK_ROWS = 16


@dataclass(frozen=True)
class Graph:
    """An HNSW graph of unit-length float32 ``points``, with ``layers`` ordered bottom to top."""

    points: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, points: np.ndarray, degree: int, width: int) -> "Graph":
        """Build a graph, linking each point to ``degree`` of its ``width`` nearest candidates."""
        layers = [
            np.full(shape, -1, np.int32) for shape in _layer_shapes(len(points), degree)
        ]
        graph = cls(points, layers)
        start = 1
        for level in reversed(range(len(graph.layers))):
            while start < len(graph.layers[level]):
                stop = min(
                    len(graph.layers[level]), start + min(_BATCH_SIZE, 1 + start // 8)
                )
                graph._insert(np.arange(start, stop), level, degree, width)
                start = stop
        return graph

    @classmethod
    def from_flat(
        cls, points: np.ndarray, neighbours: np.ndarray, degree: int
    ) -> "Graph":
        """Reconstruct a graph from the output of ``flat``."""
        shapes = _layer_shapes(len(points), degree)
        parts = np.split(
            neighbours, np.cumsum([rows * slots for rows, slots in shapes])[:-1]
        )
        return cls(
            points,
            [part.reshape(shape) for part, shape in zip(parts, shapes, strict=True)],
        )

    def flat(self) -> np.ndarray:
        """Flatten the neighbour lists of all layers into one array."""
        return np.concatenate([layer.ravel() for layer in self.layers])

    def search(self, queries: np.ndarray, k: int, width: int) -> np.ndarray:
        """Return the ``k`` nearest of ``width`` candidates per unit query, padded with -1."""
        results = []
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE]
            nearest, _ = self._beam(
                self.layers[0], batch, self._descend(batch, 0), max(width, k)
            )
            results.append(nearest[:, :k])
        return np.concatenate(results)

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:level:-1]:
            entry_points, _ = self._beam(layer, queries, entry_points, _DESCENT_WIDTH)
        return entry_points

    def _insert(
        self, new_nodes: np.ndarray, top_level: int, degree: int, width: int
    ) -> None:
        queries = self.points[new_nodes]
        # Earlier points in the batch are not linked yet, so a graph search would miss them.
        peers = np.where(new_nodes < new_nodes[:, None], new_nodes, -1)
        peer_scores = queries @ queries.T
        nearest = self._descend(queries, top_level)
        for layer in self.layers[top_level::-1]:
            nearest, scores = self._beam(layer, queries, nearest, width)
            top_k = _top_k_nodes(
                np.hstack([nearest, peers]), np.hstack([scores, peer_scores]), width
            )
            neighbours = self._diverse(*top_k, degree)
            layer[new_nodes, : neighbours.shape[1]] = neighbours
            self._link_back(layer, new_nodes, neighbours)

    def _link_back(
        self, layer: np.ndarray, new_nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        rows, slots = np.nonzero(neighbours >= 0)
        order = np.lexsort((slots, neighbours[rows, slots]))
        sources = new_nodes[rows[order]]
        targets = neighbours[rows, slots][order]
        affected, first, inverse = np.unique(
            targets, return_index=True, return_inverse=True
        )
        rank = np.arange(len(targets)) - first[inverse]
        backlinks = np.full((len(affected), rank.max() + 1), -1, np.int32)
        backlinks[inverse, rank] = sources
        merged = np.sort(
            np.hstack([layer[affected], backlinks[:, :_BACKLINK_BATCH_SIZE]])
        )[:, ::-1]
        max_degree = layer.shape[1]
        layer[affected] = merged[:, :max_degree]
        overflow = merged[:, max_degree] >= 0
        if overflow.any():
            nodes = affected[overflow]
            merged = merged[overflow]
            top_k = _top_k_nodes(
                merged, self._nearness(self.points[nodes], merged), merged.shape[1]
            )
            layer[nodes] = self._diverse(*top_k, max_degree)

    def _diverse(
        self, candidates: np.ndarray, scores: np.ndarray, k: int
    ) -> np.ndarray:
        """Select ``k`` neighbours using the HNSW diversity heuristic.

        Prefer candidates closer to the base point than to any previously selected candidate.
        """
        prune_masks = np.empty((candidates.shape[1], *candidates.shape), bool)
        for block in _cache_block_slices(len(candidates)):
            vectors = self.points.take(candidates[block], axis=0)
            gram = vectors @ vectors.transpose(0, 2, 1).copy()
            np.greater(
                gram,
                scores[block, None, :],
                out=prune_masks[:, block].transpose(1, 0, 2),
            )
        selected = np.zeros(candidates.shape, bool)
        pruned = candidates < 0
        for i, prune_mask in enumerate(prune_masks):
            selected[:, i] = eligible = ~pruned[:, i]
            pruned[eligible] |= prune_mask[eligible]
        order = np.argsort(~selected, axis=1, kind="stable")[:, :k]
        return np.take_along_axis(candidates, order, axis=1)

    def _beam(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search until each query's ``width`` best candidates are all expanded."""
        # Each query has one flag per point, plus a leading one so empty slots (-1) count as visited.
        visited = np.zeros(len(queries) * (len(layer) + 1), bool)
        offsets = 1 + (len(layer) + 1) * np.arange(len(queries))[:, None]
        visited[offsets - 1] = visited[offsets + entry_points] = True
        beam = _encode_sort_keys(entry_points, self._nearness(queries, entry_points))
        while (frontier := _top_k_keys(beam * (beam & 1), _EXPANSION_BATCH_SIZE)).any():
            beam -= beam & (beam >= frontier.min(axis=1, keepdims=True))
            adjacency = layer.take(_decode_nodes(frontier.T), axis=0)
            adjacency[frontier.T == 0] = -1
            for neighbours in adjacency:
                flag_indices = offsets + neighbours
                neighbours |= -visited.take(flag_indices).view(np.int8)
                visited[flag_indices] = True
            candidates = np.sort(np.hstack(adjacency))
            candidates = candidates[:, np.searchsorted(candidates.max(axis=0), 0) :]
            candidate_keys = _encode_sort_keys(
                candidates, self._nearness(queries, candidates)
            )
            beam = _top_k_keys(np.hstack([beam, candidate_keys]), width)
        nodes = _decode_nodes(beam)
        return _top_k_nodes(nodes, self._nearness(queries, nodes), width)

    def _nearness(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each query's dot products with its ``nodes``. Empty slots get arbitrary values."""
        blocks = _cache_block_slices(len(nodes))
        dots = [
            self.points.take(nodes[rows], axis=0) @ queries[rows, :, None]
            for rows in blocks
        ]
        return np.concatenate(dots)[:, :, 0]


def _layer_shapes(n_points: int, degree: int) -> list[tuple[int, int]]:
    """Return (points, neighbour slots) per layer. Layers shrink by a factor of ``degree``."""
    shapes = [(n_points, 2 * degree)]
    while (n_points := n_points // degree) > 1:
        shapes.append((n_points, degree))
    return shapes


def _cache_block_slices(n_rows: int) -> list[slice]:
    """Return row slices small enough for their gathered vectors to fit in the CPU cache."""
    return [
        slice(i, i + _CACHE_BLOCK_ROWS) for i in range(0, n_rows, _CACHE_BLOCK_ROWS)
    ]


def _encode_sort_keys(nodes: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Pack score, node and an unexpanded flag into keys that sort by score. Node -1 maps to 0."""
    score_bits = (scores + np.float32(2)).view(np.int32).astype(np.int64)
    return (score_bits << 32 | 2 * nodes + 3) * (nodes >= 0)


def _decode_nodes(keys: np.ndarray) -> np.ndarray:
    return (keys.astype(np.int32) >> 1) - 1


def _top_k_keys(keys: np.ndarray, k: int) -> np.ndarray:
    return np.sort(keys)[:, -k:]


def _top_k_nodes(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(np.where(nodes >= 0, -scores, np.inf), axis=1, kind="stable")[
        :, :k
    ]
    return np.take_along_axis(nodes, order, axis=1), np.take_along_axis(
        scores, order, axis=1
    )
