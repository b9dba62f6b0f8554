"""A forest of random-projection trees: the small, fitted part of the nearest-neighbour index."""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _lift_to_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Map vectors onto the unit sphere by adding one dimension (Bachrach et al., 2014).

    This reduces maximum inner product search to nearest-neighbour search.
    """
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _random_direction(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return a random unit vector biased towards the points' high-variance directions."""
    direction = rng.standard_normal(points.shape[1])
    if len(points) > 1:
        centred = points - points.mean(axis=0)
        weighted_direction = centred.T @ (centred @ direction)
        direction = weighted_direction if weighted_direction.any() else direction
    return _l2_normalize(direction)


@dataclass(frozen=True)
class Forest:
    """Complete binary trees whose nodes split at the median of a random projection.

    Node 1 is a tree's root, and node n has children 2n and 2n + 1. Leaf ids are global across the
    forest and ordered so that leaves with nearby ids are close together in one tree.
    """

    normals: np.ndarray
    cuts: np.ndarray
    longest: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_norm: float, trees: int, depth: int, seed: int
    ) -> "Forest":
        """Fit the trees on a sample of vectors whose norms are at most `max_norm`."""
        points = _lift_to_sphere(sample, max_norm)
        rng = np.random.default_rng(seed)
        normals = np.zeros((trees, 2**depth, points.shape[1]))
        thresholds = np.zeros((trees, 2**depth))
        for tree in range(trees):
            points_by_node = {1: points}
            for node in range(1, 2**depth):
                node_points = points_by_node.pop(node)
                normals[tree, node] = _random_direction(node_points, rng)
                projections = node_points @ normals[tree, node]
                thresholds[tree, node] = (
                    np.median(projections) if len(node_points) else 0.0
                )
                right_mask = projections > thresholds[tree, node]
                points_by_node[2 * node], points_by_node[2 * node + 1] = (
                    node_points[~right_mask],
                    node_points[right_mask],
                )
        return cls(normals, thresholds, max_norm)

    @property
    def dimensions(self) -> int:
        return self.normals.shape[2] - 1

    @property
    def leaves_per_tree(self) -> int:
        return self.cuts.shape[1]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        points = _lift_to_sphere(vectors, self.longest)
        num_leaves = self.leaves_per_tree
        leaves = []
        for tree, (normals, thresholds) in enumerate(zip(self.normals, self.cuts)):
            nodes = np.ones(len(points), np.int32)
            for _ in range(num_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    np.einsum("ij,ij->i", points, normals[nodes]) > thresholds[nodes]
                )
            leaves.append(tree * num_leaves + nodes - num_leaves)
        return np.column_stack(leaves)

    def leaves_by_promise(self, query: np.ndarray) -> Iterator[int]:
        """Yield every leaf id in best-first order, using one priority queue for all trees.

        A branch's cost is the sum of squared distances from the query to the hyperplanes that
        separate it from the branch. The search therefore favours the trees that best fit the query.
        """
        query = np.append(_l2_normalize(query), 0.0)
        num_leaves = self.leaves_per_tree
        queue = [(0.0, tree, 1) for tree in range(len(self.cuts))]
        while queue:
            cost, tree, node = heappop(queue)
            normals = self.normals[tree]
            thresholds = self.cuts[tree]
            while node < num_leaves:
                margin = float(normals[node].dot(query) - thresholds[node])
                node = 2 * node + (margin > 0)
                heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield tree * num_leaves + node - num_leaves
