"""Cover trees over integer vectors, with dual-tree maximum inner product search (MIPS).

See Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor" (2006), and Curtin and
Ram, "Dual-tree fast exact max-kernel search" (2014).
"""

import math
from typing import NamedTuple, Self

import numpy as np

from cartwright.llm.arrays import concat_ranges

LEAF_SIZE = 16
# With fewer data points, scoring an entire query node is faster than splitting it.
MIN_POINTS_TO_SPLIT = 128
_NO_SCORE = np.iinfo(np.int64).min
_ROUNDING_TOLERANCE = 1e-9


class CoverTree(NamedTuple):
    """A cover tree in which each node covers the points [start, stop) and is centred on the first.

    Node 0 is the root. The children of node n are `child_starts[n]` up to `child_starts[n + 1]`,
    and the first shares its centre. A node's scale is the largest power of two below its radius.
    Child centres are more than that scale apart (separation), and every point is within that scale
    of one (covering). Only in a leaf, which is small or holds duplicates of a single point, does
    every point become its own child.
    """

    ids: np.ndarray
    points: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    radii: np.ndarray
    child_starts: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> Self:
        """Build a tree from one or more points."""
        order = np.arange(len(ids))
        coordinates = points.astype(np.float64)
        spans = [(0, len(ids))]
        radii = []
        child_starts = []
        for start, stop in spans:
            child_starts.append(len(spans))
            if stop - start == 1:
                radii.append(0.0)
                continue
            members = order[start:stop]
            offsets = coordinates[members] - coordinates[members[0]]
            radii.append(radius := float(np.linalg.norm(offsets, axis=1).max()))
            if len(members) <= LEAF_SIZE or radius == 0:
                groups = np.arange(len(members))[:, None]
            else:
                groups = _group_by_centre(
                    offsets,
                    2.0 ** (math.ceil(math.log2(radius) - _ROUNDING_TOLERANCE) - 1),
                )
            order[start:stop] = members[np.concatenate(groups)]
            stops = (start + np.cumsum([len(group) for group in groups])).tolist()
            spans.extend(zip([start, *stops], stops))
        downcast_points = points[order].astype(
            np.min_scalar_type(-int(np.abs(points).max(initial=0)) - 1)
        )
        child_starts = np.array([*child_starts, len(spans)])
        return cls(
            ids[order],
            downcast_points,
            *np.array(spans).T,
            np.array(radii),
            child_starts,
        )

    def children(self, nodes: np.ndarray, skip: int = 0) -> np.ndarray:
        """Return the children of all `nodes`, omitting the first `skip` children of each."""
        return concat_ranges(
            self.child_starts[nodes] + skip, self.child_starts[nodes + 1]
        )


def _group_by_centre(points: np.ndarray, scale: float) -> list[np.ndarray]:
    """Group points around centres more than `scale` apart. Each group lists its centre first."""
    sq_norms = np.einsum("ij,ij->i", points, points)
    is_unassigned = np.ones(len(points), bool)
    groups = []
    for centre in range(len(points)):
        if is_unassigned[centre]:
            sq_distances = (
                sq_norms[centre:]
                - 2 * (points[centre:] @ points[centre])
                + sq_norms[centre]
            )
            groups.append(
                centre
                + np.flatnonzero(is_unassigned[centre:] & (sq_distances <= scale**2))
            )
            is_unassigned[groups[-1]] = False
    return groups


class TopKResults:
    """The running top `k` `scores` of each query, in descending order, and their data `ids`."""

    def __init__(self, query_ids: np.ndarray, k: int):
        self.query_ids, self.k = query_ids, k
        self.scores = np.full((len(query_ids), k), _NO_SCORE)
        self.ids = np.zeros_like(self.scores)

    def offer(self, rows: slice, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge a score matrix for new points into the top k of `rows`. The smaller id wins ties."""
        k, current_scores = self.k, self.scores[rows]
        scores[self.query_ids[rows, None] == ids] = _NO_SCORE
        is_candidate = scores >= current_scores[:, -1:]
        if np.count_nonzero(is_candidate) > 2 * current_scores.size:
            is_candidate &= scores >= np.partition(scores, -k, axis=1)[:, [-k]]
        row, column = np.nonzero(is_candidate)
        scores = np.append(current_scores, scores[row, column])
        ids = np.append(self.ids[rows], ids[column])
        row = np.append(np.arange(len(current_scores)).repeat(k), row)
        order = np.lexsort((ids, ~scores, row))
        top_idx = order[
            np.searchsorted(row[order], np.arange(len(current_scores)))[:, None]
            + np.arange(k)
        ]
        self.scores[rows], self.ids[rows] = scores[top_idx], ids[top_idx]

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query id, data id and score of every match."""
        has_score = self.scores != _NO_SCORE
        return (
            self.query_ids[has_score.nonzero()[0]],
            self.ids[has_score],
            self.scores[has_score],
        )


class DualTreeSearch:
    """Updates `best` with each query's largest inner products, excluding matches on its own id.

    A query node and its candidate data nodes are traversed together. A data node is pruned once
    the upper bound on the inner product, given both nodes' radii, falls below the query node's
    lowest kth score. Results already collected from other data trees therefore enable pruning from
    the start. `scored` counts the inner products computed in base cases.
    """

    def __init__(self, queries: CoverTree, data: CoverTree, best: TopKResults):
        self.queries = queries
        self.data = data
        self.best = best
        self.scored = 0
        num_dims = min(queries.points.shape[1], data.points.shape[1])
        query_points = queries.points[:, :num_dims]
        data_points = data.points[:, :num_dims]
        self._asked_norms = np.linalg.norm(query_points.astype(np.float64), axis=1)
        self._stored_norms = np.linalg.norm(data_points.astype(np.float64), axis=1)
        score_bound = (
            self._asked_norms.max()
            * self._stored_norms.max()
            * (1 + _ROUNDING_TOLERANCE)
        )
        if score_bound >= 2**63:
            raise OverflowError("Inner products of these vectors may not fit 64 bits")
        exact_dtype = np.float64 if score_bound < 2**53 else np.int64
        self._asked = query_points.astype(exact_dtype)
        self._stored = data_points.astype(exact_dtype)

    def run(self) -> None:
        """Search the whole data tree."""
        queries = self.queries
        data = self.data
        root = np.zeros(1, np.int64)
        sizes = data.stops - data.starts
        initial_nodes = data.children(root) if sizes[0] > 1 else root
        self._score(0, data.starts[initial_nodes])
        stack = [(0, initial_nodes)]
        while stack:
            query_node, nodes = stack.pop()
            nodes = self._promising(query_node, nodes[sizes[nodes] > 1])
            if not nodes.size:
                continue
            is_query_wider = queries.radii[query_node] > data.radii[nodes[0]]
            if is_query_wider and sizes[nodes].sum() > MIN_POINTS_TO_SPLIT:
                stack.extend(
                    (child, nodes) for child in queries.children(np.array([query_node]))
                )
            else:
                expanded, deferred = np.split(nodes, [math.ceil(len(nodes) / 4)])
                self._score(query_node, data.starts[data.children(expanded, skip=1)])
                stack.append(
                    (query_node, np.concatenate([deferred, data.children(expanded)]))
                )

    def _promising(self, query_node: int, nodes: np.ndarray) -> np.ndarray:
        """Return the data nodes that may hold a match for `query_node`, highest centre score first."""
        start = self.queries.starts[query_node]
        stop = self.queries.stops[query_node]
        query_radius = self.queries.radii[query_node]
        query_norm = self._asked_norms[start]
        centres = self.data.starts[nodes]
        radii = self.data.radii[nodes]
        centre_scores = self._stored[centres] @ self._asked[start]
        norms = self._stored_norms[centres]
        margins = (query_norm + query_radius) * (norms + radii) * (
            1 + _ROUNDING_TOLERANCE
        ) - query_norm * norms
        may_match = centre_scores + margins >= self.best.scores[start:stop, -1].min()
        return nodes[may_match][np.argsort(-centre_scores[may_match])]

    def _score(self, query_node: int, point_idx: np.ndarray) -> None:
        """Score all queries in `query_node` against data points new to them and update the top k."""
        rows = slice(self.queries.starts[query_node], self.queries.stops[query_node])
        scores = (self._asked[rows] @ self._stored[point_idx].T).astype(np.int64)
        self.scored += scores.size
        self.best.offer(rows, self.data.ids[point_idx], scores)
