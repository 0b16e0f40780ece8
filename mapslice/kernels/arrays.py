"""Convert between nested Arrow arrays and flat NumPy arrays with list lengths."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

_MAX_PAIRS = 1 << 15


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values of a list array and the length of each list. Null lists have length 0."""
    return lists.flatten(), lists.value_lengths().fill_null(0).to_numpy().astype(
        np.int64
    )


def build_list_array(
    values: pa.Array, counts: Sequence[int], is_null: Sequence[bool] | None = None
) -> pa.Array:
    """Build a list array from flat values and list lengths. The inverse of :func:`flatten_lists`."""
    mask = None if is_null is None else pa.array(is_null, pa.bool_())
    return pa.ListArray.from_arrays(
        pa.array(offsets(counts), pa.int32()), values, mask=mask
    )


def fields(structs: pa.Array, *names: str) -> list[np.ndarray]:
    """Extract the named numeric fields of a struct array as NumPy arrays."""
    return [structs.field(name).to_numpy(zero_copy_only=False) for name in names]


def build_struct_array(**columns) -> pa.Array:
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def offsets(counts: Sequence[int]) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value, given the list lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    output_offsets = offsets(counts)
    return np.arange(output_offsets[-1]) + np.repeat(
        starts - output_offsets[:-1], counts
    )


def iter_index_pairs(
    starts: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every ``(i, j)`` with ``j`` in the i-th range, in batches sized to fit the CPU cache."""
    end_offsets = np.cumsum(counts)
    lo = 0
    while lo < len(counts):
        hi = max(
            lo + 1,
            np.searchsorted(
                end_offsets, end_offsets[lo] - counts[lo] + _MAX_PAIRS, side="right"
            ),
        )
        yield lo + parent_indices(counts[lo:hi]), concat_ranges(
            starts[lo:hi], counts[lo:hi]
        )
        lo = hi


def split(values, counts: Sequence[int]) -> list:
    """Split ``values`` into consecutive slices of the given lengths."""
    bounds = offsets(counts).tolist()
    return [values[start:stop] for start, stop in zip(bounds, bounds[1:])]


class FlatGeometries:
    """The ``pieces`` of a geometry column as flat coordinates, with the ring, piece and row index of each vertex."""

    def __init__(self, rows: pa.Array):
        pieces, self.pieces_per_row = flatten_lists(rows)
        rings, self.rings_per_piece = flatten_lists(pieces)
        points, self.vertices_per_ring = flatten_lists(rings)
        self.x, self.y = fields(points, "x", "y")
        self.piece_row, self.ring_piece = parent_indices(
            self.pieces_per_row
        ), parent_indices(self.rings_per_piece)
        self.vertex_ring = parent_indices(self.vertices_per_ring)
        self.vertex_piece = self.ring_piece[self.vertex_ring]
        self.vertex_row = self.piece_row[self.vertex_piece]

    def edges(self) -> np.ndarray:
        """Return the edge from each vertex to the next in its ring. The last vertex gets a zero-length edge."""
        next_idx = np.arange(len(self.x))
        next_idx[:-1] += self.vertex_ring[1:] == self.vertex_ring[:-1]
        return np.array([self.x, self.y, self.x[next_idx], self.y[next_idx]])


def to_coordinate_arrays(vertex_lists: pa.Array) -> list[np.ndarray]:
    """Convert each vertex list to an ``(n, 2)`` coordinate array."""
    points, counts = flatten_lists(vertex_lists)
    return split(np.column_stack(fields(points, "x", "y")), counts)


def build_pieces_array(
    rows: Sequence[Sequence[Sequence[np.ndarray]] | None],
) -> pa.Array:
    """Build the ``pieces`` array of a geometry column from ``(n, 2)`` rings nested by row and piece."""
    pieces = [piece for row in rows for piece in row or ()]
    rings = [ring for piece in pieces for ring in piece]
    points = np.concatenate([np.empty((0, 2)), *rings])
    nested = build_list_array(
        build_list_array(
            build_struct_array(x=points[:, 0], y=points[:, 1]), list(map(len, rings))
        ),
        list(map(len, pieces)),
    )
    return build_list_array(
        nested, [len(row or ()) for row in rows], [row is None for row in rows]
    )
