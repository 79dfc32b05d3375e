"""A cover tree (Beygelzimer, Kakade and Langford, 2006) for exact inner product search in one cell of integer vectors.

The inner product is not a metric, but it reduces to angular distance on a sphere. Each vector gets an extra component
that pads it to the maximum norm (Bachrach et al., 2014). A query gets a zero there, so its scores are unchanged and
depend only on the angle. If a node's point is at angle ``a`` from a query and covers its descendants within angle
``r``, their scores lie between the cosines of ``a + r`` and ``a - r``, multiplied by both norms.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Level i has angular radius BASE ** i. Distances concentrate in high dimensions, so levels must be closely spaced.
BASE = 1.15
LEAF_POINTS = 64
MAX_CHILDREN = 128

# Angular and relative tolerance used to widen the bounds; far larger than any rounding error.
_TOLERANCE = 1e-6
_VERIFY_BATCH_SIZE = 256
_NO_POINT = np.iinfo(np.int64).max


class Queries(NamedTuple):
    """Integer query vectors, each with an inclusive range of accepted scores."""

    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray


# Maps query indices and point indices to a boolean matrix of the allowed pairs.
CandidateFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree.

    Node ``i`` is the point ``centres[i]``, and covers the points ``order[spans[i, 0]:spans[i, 1]]`` within
    ``radii[i]``. Its children are the nodes from ``children[i, 0]`` to ``children[i, 1]``, exclusive. They belong to
    the first level with a smaller radius than the parent's: they cover its points within that radius, are separated by
    more than it, and the first has the parent's centre. A node remains a leaf if it has few points, if they coincide,
    or if splitting would create too many children for effective pruning.
    """

    points: np.ndarray
    order: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    spans: np.ndarray
    children: np.ndarray
    length: float

    @classmethod
    def build(cls, points: np.ndarray, leaf_points: int = LEAF_POINTS) -> CoverTree:
        """Build the tree breadth-first from one or more integer vectors."""
        unit_vectors, max_norm = lift_to_unit_sphere(points)
        order = np.arange(len(points))
        nodes = [(0, 0, len(points))]
        radii, children = [], []
        for centre, start, stop in nodes:
            members = order[start:stop]
            first_child = len(nodes)
            member_vectors = unit_vectors[members]
            radii.append(
                math.acos(np.clip((member_vectors @ unit_vectors[centre]).min(), -1, 1))
            )
            if len(members) > leaf_points and radii[-1] > _TOLERANCE:
                net = _farthest_point_net(
                    member_vectors,
                    int(np.flatnonzero(members == centre)[0]),
                    next_level_radius(radii[-1]),
                )
                if net:
                    child_centres, assignments = net
                    ends = start + np.cumsum(np.bincount(assignments))
                    nodes += zip(
                        members[child_centres].tolist(),
                        [start, *ends[:-1].tolist()],
                        ends.tolist(),
                    )
                    order[start:stop] = members[np.argsort(assignments, kind="stable")]
            children.append((first_child, len(nodes)))
        node_table = np.array(nodes)
        downcast_points = points.astype(
            np.min_scalar_type(-1 - np.abs(points).max(initial=0))
        )
        return cls(
            downcast_points,
            order,
            node_table[:, 0],
            np.array(radii),
            node_table[:, 1:],
            np.array(children),
            max_norm,
        )

    def search(
        self, queries: Queries, k: int, candidate_filter: CandidateFilter
    ) -> TopKResults:
        """Return each query's top ``k`` scores within its score range, breaking ties by lowest point index.

        The queries traverse the tree as a batch, in best-first order. A node is pruned for a query if its bounds are
        outside the score range or below the current ``k``-th best. At a leaf, the remaining queries are scored exactly.
        """
        top_k = TopKResults(queries, k)
        float_vectors = queries.vectors.astype(np.float64)
        scales = np.linalg.norm(float_vectors, axis=1) * self.length
        # Doubles multiply far faster than integers, and remain exact as long as every partial sum is below 2 ** 53.
        exact_vectors = (
            float_vectors if scales.max(initial=0) < 2**52 else queries.vectors
        )

        def compute_bounds(
            query_indices: np.ndarray, nodes: slice
        ) -> tuple[np.ndarray, np.ndarray]:
            """Return, per query and node, whether it may hold a better score and its normalised upper bound."""
            scale = scales[query_indices, None]
            radii = self.radii[nodes] + _TOLERANCE
            cosines = (
                float_vectors[query_indices]
                @ self.points[self.centres[nodes]].T
                / np.maximum(scale, 1)
            )
            angles = np.arccos(np.clip(cosines, -1, 1))
            upper = np.minimum(
                scale * (np.cos(np.maximum(angles - radii, 0)) + _TOLERANCE),
                queries.high[query_indices, None],
            )
            lower = np.maximum(
                scale * (np.cos(np.minimum(angles + radii, np.pi)) - _TOLERANCE),
                top_k.scores[query_indices, -1:],
            )
            return lower <= upper, upper / np.maximum(scale, 1)

        heap = [(0.0, 0, np.arange(len(float_vectors)))]
        while heap:
            _, node, query_indices = heapq.heappop(heap)
            query_indices = query_indices[
                compute_bounds(query_indices, slice(node, node + 1))[0][:, 0]
            ]
            child_start, child_end = self.children[node]
            if child_start < child_end:
                may_improve, upper_bounds = compute_bounds(
                    query_indices, slice(child_start, child_end)
                )
                for child in np.flatnonzero(may_improve.any(axis=0)):
                    active_mask = may_improve[:, child]
                    heapq.heappush(
                        heap,
                        (
                            -upper_bounds[active_mask, child].mean(),
                            child_start + child,
                            query_indices[active_mask],
                        ),
                    )
            elif len(query_indices):
                leaf = self.order[slice(*self.spans[node])]
                for point_indices in np.split(
                    leaf, range(_VERIFY_BATCH_SIZE, len(leaf), _VERIFY_BATCH_SIZE)
                ):
                    scores = (
                        exact_vectors[query_indices]
                        @ self.points[point_indices].T.astype(exact_vectors.dtype)
                    ).astype(np.int64)
                    top_k.offer(
                        query_indices,
                        point_indices,
                        scores,
                        candidate_filter(query_indices, point_indices),
                    )
        return top_k


class TopKResults:
    """The running top ``k`` ``scores`` and point indices (``numbers``) per query; ``verified`` counts scored pairs.

    An empty slot holds the minimum of the score range and ranks after any point, so the last slot is always the cutoff.
    """

    def __init__(self, queries: Queries, k: int) -> None:
        self.scores = np.repeat(queries.low[:, None], k, axis=1)
        self.numbers = np.full(self.scores.shape, _NO_POINT)
        self.verified = 0
        self._high = queries.high

    def offer(
        self,
        query_indices: np.ndarray,
        point_indices: np.ndarray,
        scores: np.ndarray,
        allowed_mask: np.ndarray,
    ) -> None:
        """Merge a query-by-point score matrix into the top-k results."""
        self.verified += scores.size
        cutoffs = self.scores[query_indices, -1:]
        k = self.scores.shape[1]
        rows, columns = np.nonzero(
            allowed_mask
            & (scores >= cutoffs)
            & (scores <= self._high[query_indices, None])
        )
        hit_queries = query_indices[rows]
        hit_points = point_indices[columns]
        hit_scores = scores[rows, columns]
        beats_cutoff = (hit_scores > self.scores[hit_queries, -1]) | (
            hit_points < self.numbers[hit_queries, -1]
        )
        updated_queries = np.unique(hit_queries[beats_cutoff])
        hit_queries = np.concatenate(
            [hit_queries[beats_cutoff], np.repeat(updated_queries, k)]
        )
        hit_points = np.concatenate(
            [hit_points[beats_cutoff], self.numbers[updated_queries].ravel()]
        )
        hit_scores = np.concatenate(
            [hit_scores[beats_cutoff], self.scores[updated_queries].ravel()]
        )
        sort_order = np.lexsort((hit_points, ~hit_scores, hit_queries))
        top_indices = sort_order[
            np.searchsorted(hit_queries[sort_order], updated_queries)[:, None]
            + np.arange(k)
        ]
        self.scores[updated_queries], self.numbers[updated_queries] = (
            hit_scores[top_indices],
            hit_points[top_indices],
        )

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, point index and score of every filled slot."""
        filled_mask = self.numbers != _NO_POINT
        return (
            np.nonzero(filled_mask)[0],
            self.numbers[filled_mask],
            self.scores[filled_mask],
        )


def lift_to_unit_sphere(points: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the points as unit vectors with one extra component, and the common norm they were divided by."""
    float_points = points.astype(np.float64)
    squared_norms = np.einsum("ij,ij->i", float_points, float_points)
    max_squared_norm = max(squared_norms.max(), 1.0)
    return np.column_stack(
        [float_points, np.sqrt(max_squared_norm - squared_norms)]
    ) / math.sqrt(max_squared_norm), math.sqrt(max_squared_norm)


def next_level_radius(radius: float) -> float:
    """Return the covering radius of the highest level that is below ``radius`` by at least a small margin."""
    return BASE ** (math.ceil(math.log(radius, BASE) - 0.01) - 1)


def _farthest_point_net(
    points: np.ndarray, start_index: int, radius: float
) -> tuple[list[int], np.ndarray] | None:
    """Select centres more than ``radius`` apart that cover all points within it, and assign each point to the nearest.

    Uses farthest-first traversal. Returns None if one centre suffices or more than ``MAX_CHILDREN`` are needed.
    """
    centres = [start_index]
    assignments = np.zeros(len(points), np.intp)
    max_cosines = points @ points[start_index]
    while max_cosines[farthest := int(max_cosines.argmin())] < math.cos(radius):
        if len(centres) == MAX_CHILDREN:
            return None
        cosines = points @ points[farthest]
        assignments[cosines > max_cosines] = len(centres)
        centres.append(farthest)
        np.maximum(max_cosines, cosines, out=max_cosines)
    return (centres, assignments) if len(centres) > 1 else None
