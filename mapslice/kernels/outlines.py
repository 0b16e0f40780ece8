"""Flat array representation of a tile column (see :mod:`mapslice.operators.tiles`), with point-in-polygon tests."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from mapslice.kernels.arrays import (
    FlatGeometries,
    iter_index_pairs,
    build_list_array,
    offsets,
    parent_indices,
    flatten_lists,
)
from mapslice.kernels.edges import in_bbox, pick, side

TILE_FIELDS = (
    "west",
    "south",
    "east",
    "north",
    "parity",
    "edges.x1",
    "edges.y1",
    "edges.x2",
    "edges.y2",
    "edges.mark",
)


class Edges:
    """Edges sorted by tile ``row``, each with a ``mark`` that identifies its polygon piece."""

    def __init__(
        self, endpoints: np.ndarray, row: np.ndarray, mark: np.ndarray, n_rows: int
    ):
        self.ends = endpoints
        self.row = row
        self.mark = mark
        self.count = np.bincount(row, minlength=n_rows)
        self.first = offsets(self.count)[:-1]

    def paired_with(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs matching each entry of ``rows`` with every edge of that row."""
        return iter_index_pairs(self.first[rows], self.count[rows])

    def level_with(
        self, rows: np.ndarray, y_min: np.ndarray, y_max: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the pairs from :meth:`paired_with` whose edge overlaps the range ``[y_min, y_max]``."""
        south = np.minimum(*self.ends[1::2])
        north = np.maximum(*self.ends[1::2])
        for query_idx, edge_idx in self.paired_with(rows):
            overlapping = np.flatnonzero(
                (south[edge_idx] <= y_max[query_idx])
                & (y_min[query_idx] <= north[edge_idx])
            )
            yield query_idx[overlapping], edge_idx[overlapping]

    def locate(
        self, rows: np.ndarray, x: np.ndarray, y: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Test each point against its row's edges by ray casting, and return ``(inside, on_boundary)`` masks."""
        parity = np.zeros(len(rows), np.int64)
        on_boundary = np.zeros(len(rows), bool)
        for point_idx, edge_idx in self.level_with(rows, y, y):
            endpoints = pick(self.ends, edge_idx)
            px = x[point_idx]
            py = y[point_idx]
            sides = side(endpoints, px, py)
            is_upward = endpoints[3] > py
            on_boundary[point_idx[(sides == 0) & in_bbox(endpoints, px, py)]] = True
            crossed = ((endpoints[1] > py) != is_upward) & ((sides > 0) == is_upward)
            np.bitwise_xor.at(parity, point_idx[crossed], self.mark[edge_idx[crossed]])
        return parity != 0, on_boundary

    def flanks(self, rows: np.ndarray, rays: np.ndarray) -> np.ndarray:
        """Return whether the points just left and right of each ray, infinitesimally close to its origin, are inside.

        These symbolically perturbed points never lie on a boundary, so they distinguish overlapping from touching
        without a tolerance.
        """
        parity = np.zeros((2, len(rows)), np.int64)
        for ray_idx, edge_idx in self.level_with(rows, rays[1], rays[1]):
            x1, y1, x2, y2 = endpoints = pick(self.ends, edge_idx)
            x, y, to_x, to_y = pick(rays, ray_idx)
            sides = side(endpoints, x, y)
            sides = np.where(sides != 0, sides, side(endpoints, to_x, to_y))
            dot_product = (x2 - x1) * (to_x - x) + (y2 - y1) * (to_y - y)
            for side_idx, sign in enumerate((1, -1)):
                is_downward = (to_y < y) | ((to_y == y) & (sign * to_x < sign * x))
                above1 = (y1 > y) | (is_downward & (y1 == y))
                above2 = (y2 > y) | (is_downward & (y2 == y))
                crossed = (above1 != above2) & (
                    ((sides > 0) | ((sides == 0) & (sign * dot_product > 0))) == above2
                )
                np.bitwise_xor.at(
                    parity[side_idx], ray_idx[crossed], self.mark[edge_idx[crossed]]
                )
        return parity != 0


class Tiles:
    def __init__(self, window: list[np.ndarray], parity: np.ndarray, edges: Edges):
        self.window = window
        self.parity = parity
        self.edges = edges
        self.west, self.south, self.east, self.north = window
        self.walls = self._walls()

    @classmethod
    def read(cls, columns: Sequence[pa.Array]) -> "Tiles":
        """Build tiles from one Arrow array per field in ``TILE_FIELDS``."""
        *window, parity = (column.fill_null(0).to_numpy() for column in columns[:5])
        *endpoints, mark = (column.flatten().to_numpy() for column in columns[5:])
        return cls(
            window,
            parity,
            Edges(
                np.array(endpoints),
                parent_indices(flatten_lists(columns[-1])[1]),
                mark,
                len(parity),
            ),
        )

    @classmethod
    def read_structs(cls, tiles: pa.Array) -> "Tiles":
        edges, counts = flatten_lists(tiles.field("edges"))
        return cls.read(
            [
                *tiles.flatten()[:5],
                *(build_list_array(column, counts) for column in edges.flatten()),
            ]
        )

    @classmethod
    def whole(
        cls, pieces: pa.Array, is_polygon: pa.Array, window: list[np.ndarray]
    ) -> "Tiles":
        """Build one tile per geometry. Each geometry must lie within its window."""
        geometries = FlatGeometries(pieces)
        n_rows = len(pieces)
        mark = (geometries.vertex_piece + 1) * is_polygon.to_numpy(
            zero_copy_only=False
        )[geometries.vertex_row]
        return cls(
            window,
            np.zeros(n_rows, np.int64),
            Edges(geometries.edges(), geometries.vertex_row, mark, n_rows),
        )

    def spans(self, rows: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return (
            (self.west[rows] <= x)
            & (x < self.east[rows])
            & (self.south[rows] <= y)
            & (y < self.north[rows])
        )

    def _walls(self) -> Edges:
        """Return the edges plus synthetic vertical edges east of the window that represent the rest of the boundary."""
        x = self.edges.ends[::2].ravel()
        y = self.edges.ends[1::2].ravel()
        row, mark, parity_rows = (
            np.tile(self.edges.row, 2),
            np.tile(self.edges.mark, 2),
            np.flatnonzero(self.parity),
        )
        exits_east = (
            (x >= self.east[row]) & (y >= self.south[row]) & (y < self.north[row])
        )
        row, top, mark = (
            np.concatenate([vertex_values[exits_east], tile_values])
            for vertex_values, tile_values in (
                (row, parity_rows),
                (y, self.north[parity_rows]),
                (mark, self.parity[parity_rows]),
            )
        )
        outer_x = self.east[row] + 1
        endpoints = np.hstack(
            [self.edges.ends, [outer_x, self.south[row] - 1, outer_x, top]]
        )
        row, mark = np.concatenate([self.edges.row, row]), np.concatenate(
            [self.edges.mark, mark]
        )
        order = np.argsort(row, kind="stable")
        return Edges(pick(endpoints, order), row[order], mark[order], len(self.parity))
