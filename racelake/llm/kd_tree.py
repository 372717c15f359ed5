"""A balanced kd-tree with incremental nearest-neighbour search.

The search follows Hjaltason and Samet, "Distance browsing in spatial databases" (1999).
"""

import heapq
from collections.abc import Iterator

import numpy as np


def box_distances(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the squared distance from a point to each bounding box."""
    return np.square(np.clip(point, low, high) - point).sum(axis=-1)


class KdTree:
    """A kd-tree with median splits on the widest axis. The root is node 1; ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.points = points
        self.leaves = 1 << (max(len(points) - 1, 0) // max(leaf_size, 2)).bit_length()
        self.axes, self.splits = np.zeros(self.leaves, int), np.zeros(self.leaves)
        self.low, self.high = np.zeros((2, 2 * self.leaves, points.shape[1]))
        self.members = {1: np.arange(len(points))}
        for node in range(1, 2 * self.leaves if len(points) else 1):
            node_points = points[self.members[node]]
            self.low[node], self.high[node] = node_points.min(axis=0), node_points.max(
                axis=0
            )
            if node < self.leaves:
                axis = self.axes[node] = (self.high[node] - self.low[node]).argmax()
                lower, upper = np.array_split(
                    self.members.pop(node)[node_points[:, axis].argsort(kind="stable")],
                    2,
                )
                self.splits[node] = (
                    points[lower[-1], axis] + points[upper[0], axis]
                ) / 2
                self.members |= {2 * node: lower, 2 * node + 1: upper}

    def browse(
        self, point: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield batches of row indices and squared distances, nearest first, with a lower bound for the remaining rows."""
        node_distances = box_distances(point, self.low, self.high).tolist()
        queue = [(node_distances[1], 1)]
        rows, distances = np.empty(0, int), np.empty(0)
        while queue:
            _, node = heapq.heappop(queue)
            if node < self.leaves:
                heapq.heappush(queue, (node_distances[2 * node], 2 * node))
                heapq.heappush(queue, (node_distances[2 * node + 1], 2 * node + 1))
                continue
            rows = np.append(rows, self.members[node])
            distances = np.append(
                distances, squared_distances(self.points, self.members[node], point)
            )
            lower_bound = queue[0][0] if queue else np.inf
            pending = distances > lower_bound
            ready = np.flatnonzero(~pending)
            ready = ready[distances[ready].argsort()]
            yield rows[ready], distances[ready], lower_bound
            if len(ready):
                rows = rows[pending]
                distances = distances[pending]


def assign_leaves(
    points: np.ndarray, axes: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    """Return the 0-based index of the leaf containing each point, using only the tree's split axes and values."""
    nodes = np.ones(len(points), int)
    for _ in range(len(splits).bit_length() - 1):
        nodes = 2 * nodes + (
            points[np.arange(len(points)), axes[nodes]] > splits[nodes]
        )
    return nodes - len(splits)


def squared_distances(
    points: np.ndarray, rows: np.ndarray, point: np.ndarray
) -> np.ndarray:
    """Return the squared distance from a point to each of the selected rows."""
    differences = points.take(rows, axis=0) - point
    return np.einsum("ij,ij->i", differences, differences)
