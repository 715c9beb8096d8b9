"""A BK-tree over 64-bit fingerprints, built and searched breadth-first.

See Burkhard and Keller, "Some approaches to best-match file searching" (1973).
"""

from typing import NamedTuple, Self

import numpy as np

from cartwright.llm.arrays import concat_ranges

_NUM_DISTANCES = 65


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between signed 64-bit integers, element-wise."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BkTree(NamedTuple):
    """A BK-tree rooted at node 0. Sorted edge keys encode (parent, distance) and map to children."""

    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> Self:
        """Build a tree from one or more fingerprints, equivalent to inserting them in order."""
        incoming_edges = np.zeros(len(fingerprints), np.int64)
        pending = np.arange(1, len(fingerprints))
        parents = np.zeros_like(pending)
        while pending.size:
            edge_keys = parents * _NUM_DISTANCES + hamming_distance(
                fingerprints[pending], fingerprints[parents]
            )
            edges, first_idx, inverse_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            incoming_edges[pending[first_idx]] = edges
            parents = pending[first_idx][inverse_idx]
            pending, parents = pending[parents != pending], parents[parents != pending]
        children = np.argsort(incoming_edges[1:]) + 1
        return cls(fingerprints, incoming_edges[children], children)

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, indexed fingerprint) pairs with Hamming distance at most `radius`.

        By the triangle inequality, a query at distance d from a node can only have matches in
        subtrees whose edge distance is between d - radius and d + radius.
        """
        nodes = np.zeros(len(queries), np.int64)
        matches = [np.empty((2, 0), np.int64)]
        while nodes.size:
            node_fingerprints = self.fingerprints[nodes]
            distances = hamming_distance(queries, node_fingerprints)
            matches.append(
                np.stack([queries, node_fingerprints])[:, distances <= radius]
            )
            min_keys = nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            max_keys = nodes * _NUM_DISTANCES + np.minimum(
                distances + radius, _NUM_DISTANCES - 1
            )
            starts = np.searchsorted(self.edges, min_keys)
            stops = np.searchsorted(self.edges, max_keys, side="right")
            queries = np.repeat(queries, stops - starts)
            nodes = self.children[concat_ranges(starts, stops)]
        return tuple(np.concatenate(matches, axis=1))
