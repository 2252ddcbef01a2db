"""A forest of random-projection trees (Dasgupta and Freund, 2008) over unit vectors."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Prevents a zero normal vector when the two sampled vectors are identical.
_JITTER = 1e-3


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of equal `depth`. Node 1 is the root, and node n has children 2n and 2n + 1.

    A vector goes to the right child if its dot product with `normals[tree, node]` exceeds `offsets[tree, node]`. Leaf
    IDs are unique across the forest, and `sampled[leaf]` is the number of training vectors in each leaf.
    """

    depth: int
    normals: np.ndarray
    offsets: np.ndarray
    sampled: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, depth: int, seed: int) -> "Forest":
        """Fit the forest, splitting each node near the median along the line through two of its vectors.

        The two vectors are chosen at random.
        """
        rng = np.random.default_rng(seed)
        num_leaves = 2**depth
        normals = rng.standard_normal(
            (trees, num_leaves, sample.shape[1]), np.float32
        ) * np.float32(_JITTER)
        offsets = np.zeros((trees, num_leaves))
        leaf_sizes = []
        for tree in range(trees):
            indices_by_node = {1: np.arange(len(sample))}
            for node in range(1, num_leaves):
                indices = indices_by_node.pop(node)
                normal = normals[tree, node]
                if len(indices) > 1:
                    normal += np.subtract(
                        *sample[rng.choice(indices, 2, replace=False)]
                    )
                normal /= np.linalg.norm(normal)
                projections = sample[indices] @ normal
                offsets[tree, node] = _find_split_point(projections)
                is_right = projections > offsets[tree, node]
                indices_by_node[2 * node], indices_by_node[2 * node + 1] = (
                    indices[~is_right],
                    indices[is_right],
                )
            leaf_sizes += map(len, indices_by_node.values())
        return cls(depth, normals, offsets, np.array(leaf_sizes))

    def leaves_of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the leaf ID of each vector in each tree."""
        leaves = []
        for tree, (normals, offsets) in enumerate(
            zip(self.normals, self.offsets, strict=True)
        ):
            nodes = np.ones(len(unit_vectors), np.int64)
            for _ in range(self.depth):
                nodes = 2 * nodes + (
                    np.einsum("ij,ij->i", unit_vectors, normals[nodes]) > offsets[nodes]
                )
            leaves.append(nodes + (tree - 1) * 2**self.depth)
        return np.stack(leaves, axis=1)

    def leaves_by_promise(self, unit_vector: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-first order, ranked by the sum of squared margins crossed to reach them.

        All trees share one priority queue, so the search continues in the tree with the nearest unexplored branch.
        """
        num_leaves = 2**self.depth
        queue = [(0.0, tree, 1) for tree in range(len(self.normals))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < num_leaves:
                margin = float(
                    self.normals[tree, node] @ unit_vector - self.offsets[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + (tree - 1) * num_leaves

    def leaves_to_search(
        self, unit_vector: np.ndarray, min_leaves: int, min_rows: int
    ) -> list[int]:
        """Return the top `min_leaves` leaves, adding more until those of one tree hold at least `min_rows` rows."""
        leaves = []
        rows_per_tree = [0] * len(self.normals)
        for leaf in self.leaves_by_promise(unit_vector):
            leaves.append(leaf)
            rows_per_tree[leaf >> self.depth] += self.sampled[leaf]
            if len(leaves) >= min_leaves and max(rows_per_tree) >= min_rows:
                break
        return leaves


def _find_split_point(projections: np.ndarray) -> float:
    """Return the midpoint of the non-negligible gap nearest the median, so rounding can't flip a sample's side."""
    sorted_projections = np.sort(projections)
    gaps = np.flatnonzero(np.diff(sorted_projections) > 1e-9)
    if not len(gaps):
        return float(projections.max(initial=-1.0)) + _JITTER
    gap = gaps[np.abs(2 * gaps + 2 - len(sorted_projections)).argmin()]
    return float(sorted_projections[gap : gap + 2].mean())
