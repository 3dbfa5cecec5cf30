"""A kd-tree with lazy, incremental nearest-neighbour search."""

from collections.abc import Iterator

import numpy as np

from tillhouse.llm.ragged import sizes_to_offsets, concat_ranges

_FIRST_RUN = 64


class KdTree:
    """A kd-tree built by recursively splitting at the median of the highest-variance axis.

    ``points`` holds the points grouped by leaf, and ``order`` holds their indices in the input.
    Duplicate points cannot be split, so their leaf may be larger than ``leaf_size``.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        leaves = []

        def build_subtree(
            indices: np.ndarray, low: np.ndarray, high: np.ndarray
        ) -> int | tuple:
            if len(indices) > leaf_size:
                axis = points[indices].var(axis=0).argmax()
                values = points[indices, axis]
                if values.min() < values.max():
                    split = max(np.median(values), values[values > values.min()].min())
                    axis_mask = np.arange(len(low)) == axis
                    left = build_subtree(
                        indices[values < split], low, np.where(axis_mask, split, high)
                    )
                    right = build_subtree(
                        indices[values >= split], np.where(axis_mask, split, low), high
                    )
                    return axis, split, left, right
            leaves.append((indices, low, high))
            return len(leaves) - 1

        unbounded = np.full(points.shape[1], np.inf)
        self.root = build_subtree(np.arange(len(points)), -unbounded, unbounded)
        leaf_indices, lows, highs = zip(*leaves)
        self.lows = np.array(lows)
        self.highs = np.array(highs)
        self.sizes = np.array([len(leaf) for leaf in leaf_indices])
        self.starts = sizes_to_offsets(self.sizes)
        self.order = np.concatenate(leaf_indices)
        self.points = points[self.order]

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose bounding box contains each point."""
        leaves = np.empty(len(points), np.int64)
        stack = [(self.root, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if isinstance(node, int):
                leaves[indices] = node
            elif len(indices):
                axis, split, left, right = node
                is_left = points[indices, axis] < split
                stack += [(left, indices[is_left]), (right, indices[~is_left])]
        return leaves

    def gaps(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from ``point`` to each leaf's bounding box."""
        return _squared_norms(np.clip(point, self.lows, self.highs) - point)

    def nearest_first(self, point: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Yield batches of indices into ``points``, in order of increasing distance from ``point``.

        Each batch comes with a lower bound on the squared distance of all remaining points.
        """
        leaf_distances = self.gaps(point)
        unvisited = np.argsort(leaf_distances)
        leaves_per_step = 1
        batch_size = _FIRST_RUN
        candidates = np.empty(0, np.int64)
        distances = np.empty(0)
        while len(unvisited):
            leaves = unvisited[:leaves_per_step]
            unvisited = unvisited[leaves_per_step:]
            leaves_per_step = 8 * leaves_per_step
            indices = concat_ranges(self.starts[leaves], self.sizes[leaves])
            candidates = np.concatenate([candidates, indices])
            distances = np.concatenate(
                [distances, _squared_norms(self.points.take(indices, 0) - point)]
            )

            lower_bound = leaf_distances[unvisited[0]] if len(unvisited) else np.inf
            ready = np.flatnonzero(distances <= lower_bound)
            ready = ready[np.argsort(distances[ready])]
            while len(ready) > batch_size:
                yield candidates[ready[:batch_size]], distances[ready[batch_size]]
                ready = ready[batch_size:]
                batch_size = batch_size + batch_size // 2
            yield candidates[ready], lower_bound
            candidates = candidates[distances > lower_bound]
            distances = distances[distances > lower_bound]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
