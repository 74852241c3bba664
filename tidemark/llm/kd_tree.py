"""A kd-tree for batched neighbour search between an inner and an outer radius. All distances are squared."""

from collections.abc import Iterator

import numpy as np


class KdTree:
    """A node with a bounding box. Internal nodes split their points at the median of the widest dimension."""

    def __init__(
        self,
        points: np.ndarray,
        leaf_size: int = 256,
        indices: np.ndarray | None = None,
    ) -> None:
        self.members = np.arange(len(points)) if indices is None else indices
        node_points = points[self.members]
        self.low = node_points.min(axis=0)
        self.high = node_points.max(axis=0)
        self.halves: list[KdTree] = []
        if len(node_points) <= leaf_size:
            self.points = node_points
        else:
            order = np.argsort(
                node_points[:, np.argmax(self.high - self.low)], kind="stable"
            )
            self.halves = [
                KdTree(points, leaf_size, child_indices)
                for child_indices in np.array_split(self.members[order], 2)
            ]

    def local_scale(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's distance to the second nearest point in its leaf, as an initial search radius."""
        if not self.halves:
            return np.sort(self._distances(queries), axis=1)[
                :, min(1, len(self.points) - 1)
            ]
        left, right = self.halves
        goes_left = left._gaps(queries) <= right._gaps(queries)
        scales = np.empty(len(queries))
        scales[goes_left] = left.local_scale(queries[goes_left])
        scales[~goes_left] = right.local_scale(queries[~goes_left])
        return scales

    def shell(
        self,
        queries: np.ndarray,
        query_indices: np.ndarray,
        inner_radii: np.ndarray,
        outer_radii: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each leaf, yield the selected queries' (query, point) index pairs with inner < distance <= outer."""
        query_indices = query_indices[
            self._gaps(queries[query_indices]) <= outer_radii[query_indices]
        ]
        if not len(query_indices):
            return
        for child in self.halves:
            yield from child.shell(queries, query_indices, inner_radii, outer_radii)
        if not self.halves:
            distances = self._distances(queries[query_indices])
            in_range = (distances > inner_radii[query_indices, None]) & (
                distances <= outer_radii[query_indices, None]
            )
            flat_indices = np.flatnonzero(in_range)
            query_rows = flat_indices // len(self.members)
            yield query_indices[query_rows], self.members[
                flat_indices - query_rows * len(self.members)
            ]

    def _gaps(self, queries: np.ndarray) -> np.ndarray:
        deltas = queries - queries.clip(self.low, self.high)
        return np.einsum("ij,ij->i", deltas, deltas)

    def _distances(self, queries: np.ndarray) -> np.ndarray:
        distances = queries @ (-2 * self.points.T)
        distances += np.einsum("ij,ij->i", queries, queries)[:, None]
        distances += np.einsum("ij,ij->i", self.points, self.points)
        return distances
