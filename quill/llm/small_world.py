"""A hierarchical navigable small-world graph over unit vectors.

Works on many queries at once: each step widens the beams of all of them by
the neighbours of what they found last.  Vectors are expected in random order;
layer ``l`` holds the first ``n / LINKS ** l`` of them.
"""

from __future__ import annotations

import numpy as np

LINKS = 12  # per vector and upper layer; twice as many in the lowest one
INSERTED_AT_ONCE = 1024
SEEN_CELLS = 1 << 23  # queries times vectors that are marked as seen at once
COMPARED = 1 << 22  # numbers in the candidate vectors that are compared with each other at once


def layer_sizes(rows: int) -> list[int]:
    sizes = [rows]
    while sizes[-1] > LINKS * LINKS:
        sizes.append(sizes[-1] // LINKS)
    return sizes


def links_in(layer: int) -> int:
    return LINKS if layer else 2 * LINKS


def ranked(query: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by query, then nearest first, and each entry's rank in its query."""
    order = np.lexsort((-near, query))
    query = query[order]
    return order, np.arange(len(query)) - np.searchsorted(query, query)


class SmallWorld:
    """``layers[l][i]`` lists the neighbours of vector ``i``, with -1 for none."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray, breadth: int = 48) -> SmallWorld:
        """Layer by layer from the top; vectors join in blocks no larger than
        what is there already, and also look for each other."""
        sizes = layer_sizes(len(vectors))
        world = cls(vectors, [np.full((n, links_in(i)), -1, np.int32) for i, n in enumerate(sizes)])
        for layer in reversed(range(len(sizes))):
            start = 0
            while start < sizes[layer]:
                stop = min(sizes[layer], start + min(max(start, LINKS), INSERTED_AT_ONCE))
                world._insert(layer, np.arange(start, stop), breadth)
                start = stop
        return world

    def _insert(self, layer: int, new: np.ndarray, breadth: int) -> None:
        queries = self.vectors[new]
        together = queries @ queries.T
        np.fill_diagonal(together, -2)
        most = min(breadth, len(new) - 1)
        others = np.argpartition(-together, most - 1, axis=1)[:, :most] if most else np.empty((len(new), 0), np.int64)
        at = np.repeat(np.arange(len(new)), most)
        near, found = together[at, others.ravel()], new[others.ravel()]
        if new[0]:
            above = layer + 1 < len(self.layers) and new[0] >= len(self.layers[layer + 1])
            entries = self._descend(queries, layer) if above else np.zeros(len(new), np.int64)
            old_at, old, old_near = self._search(queries, layer, entries, breadth)
            at, found, near = np.r_[at, old_at], np.r_[found, old], np.r_[near, old_near]
        self._link(layer, new[at], found, near, 2 * breadth)
        # The chosen neighbours link back, and keep the best of old and new links.
        chosen = self.layers[layer][new]
        rows, columns = np.nonzero(chosen >= 0)
        back, source = chosen[rows, columns].astype(np.int64), new[rows]
        touched = np.unique(back)
        present = self.layers[layer][touched]
        rows, columns = np.nonzero(present >= 0)
        nodes, ends = np.r_[back, touched[rows]], np.r_[source, present[rows, columns]]
        nodes, ends = np.divmod(np.unique(nodes * len(self.vectors) + ends), len(self.vectors))
        self._link(layer, nodes, ends, self._near(self.vectors, nodes, ends), 3 * links_in(layer))

    def _near(self, queries: np.ndarray, at: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", queries[at], self.vectors[nodes])

    def _link(self, layer: int, nodes: np.ndarray, ends: np.ndarray, near: np.ndarray, looked_at: int) -> None:
        """Gives each node its neighbours out of the ``looked_at`` nearest ends."""
        order, rank = ranked(nodes, near)
        order, rank = order[rank < looked_at], rank[rank < looked_at]
        changed, row = np.unique(nodes[order], return_inverse=True)
        candidates = np.full((len(changed), rank.max(initial=0) + 1), -1, np.int64)
        nearness = np.full(candidates.shape, -2, np.float32)
        candidates[row, rank], nearness[row, rank] = ends[order], near[order]
        step = max(1, COMPARED // (candidates.shape[1] * self.vectors.shape[1]))
        for i in range(0, len(changed), step):
            self.layers[layer][changed[i:i + step]] = self._spread(candidates[i:i + step], nearness[i:i + step], links_in(layer))

    def _spread(self, candidates: np.ndarray, nearness: np.ndarray, links: int) -> np.ndarray:
        """Prefers neighbours that are nearer to the node than to a neighbour
        chosen before, so that links lead out of dense groups, too; then fills
        up with the nearest others."""
        vectors = self.vectors[candidates]
        between = vectors @ vectors.transpose(0, 2, 1)
        chosen = np.zeros(candidates.shape, bool)
        for j in range(candidates.shape[1]):
            hidden = ((between[:, j] > nearness[:, j, None]) & chosen).any(axis=1)
            chosen[:, j] = ~hidden & (candidates[:, j] >= 0)
        first = np.argsort(np.where(candidates < 0, 2, ~chosen), axis=1, kind="stable")[:, :links]
        found = np.take_along_axis(candidates, first, axis=1)
        return np.pad(found, ((0, 0), (0, links - found.shape[1])), constant_values=-1)

    def _descend(self, queries: np.ndarray, layer: int) -> np.ndarray:
        """The nearest vector found in the layers above, to start from."""
        entries = np.zeros(len(queries), np.int64)
        for above in reversed(range(layer + 1, len(self.layers))):
            at, found, near = self._search(queries, above, entries, 4)
            order, rank = ranked(at, near)
            entries = found[order[rank == 0]]
        return entries

    def _search(self, queries: np.ndarray, layer: int, entries: np.ndarray, breadth: int,
                least: float = np.inf) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Beams as query, vector and cosine.  A beam holds the ``breadth``
        nearest vectors met, and beyond them all with a cosine of ``least``."""
        links = self.layers[layer]
        step = max(1, SEEN_CELLS // len(links))
        beams = [self._beams(queries[i:i + step], links, entries[i:i + step], breadth, least)
                 for i in range(0, len(queries), step)]
        at = [beam[0] + i * step for i, beam in enumerate(beams)]
        return np.concatenate(at), *(np.concatenate([beam[k] for beam in beams]) for k in (1, 2))

    def _beams(self, queries, links, entries, breadth, least):
        seen = np.zeros((len(queries), len(links)), bool)
        at, found = np.arange(len(queries)), entries
        near = self._near(queries, at, found)
        seen[at, found] = True
        fresh = np.ones(len(at), bool)
        while fresh.any():
            more = links[found[fresh]]
            more_at = np.repeat(at[fresh], links.shape[1])
            more = more.ravel()
            open_ = (more >= 0) & ~seen[more_at, more]
            more_at, more = np.divmod(np.unique(more_at[open_] * len(links) + more[open_]), len(links))
            seen[more_at, more] = True
            at, found = np.r_[at, more_at], np.r_[found, more]
            near = np.r_[near, self._near(queries, more_at, more)]
            fresh = np.r_[np.zeros(len(fresh), bool), np.ones(len(more), bool)]
            order, rank = ranked(at, near)
            order = order[(rank < breadth) | (near[order] >= least)]
            at, found, near, fresh = at[order], found[order], near[order], fresh[order]
        return at, found, near

    def search(self, queries: np.ndarray, breadth: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a vector with a cosine of at least ``least``."""
        if not len(self.vectors) or not len(queries):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        at, found, near = self._search(queries, 0, self._descend(queries, 0), breadth, least)
        return at[near >= least], found[near >= least]
