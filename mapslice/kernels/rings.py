"""Assemble a relation's ways into rings and classify them as shells or holes. Rings are ``(n, 2)`` arrays."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from mapslice.kernels.arrays import (
    to_coordinate_arrays,
    fields,
    iter_index_pairs,
    build_pieces_array,
    split,
    build_struct_array,
    flatten_lists,
)
from mapslice.kernels.edges import in_bbox, side


def stitch(relations: pa.Array) -> pa.Array:
    """Assemble each list of member ways into ``pieces`` and ``n_shells``.

    Duplicate members are ignored. ``pieces`` is null if the ways do not form closed rings.
    """
    members, counts = flatten_lists(relations)
    refs, first_nodes, last_nodes = (
        column.tolist() for column in fields(members, "ref", "first_node", "last_node")
    )
    ways = list(
        zip(
            refs,
            zip(
                zip(first_nodes, last_nodes),
                to_coordinate_arrays(members.field("path")),
            ),
        )
    )
    ring_lists = (
        _stitch_ways(*zip(*dict(group).values())) if group else None
        for group in split(ways, counts)
    )
    nested = [nest_rings(rings, rings) if rings else (None, 0) for rings in ring_lists]
    n_shells = np.array([count for _, count in nested], np.int32)
    return build_struct_array(
        pieces=build_pieces_array([pieces for pieces, _ in nested]), n_shells=n_shells
    )


def _stitch_ways(
    endpoints: Sequence[tuple[int, int]], paths: Sequence[np.ndarray]
) -> list[np.ndarray] | None:
    ways_by_node = defaultdict(list)
    for way, nodes in enumerate(endpoints):
        for node in nodes:
            ways_by_node[node].append(way)
    if any(len(ways) != 2 for ways in ways_by_node.values()):
        return None
    rings, visited = [], set()
    for way, (start, node) in enumerate(endpoints):
        if way in visited:
            continue
        segments = [paths[way]]
        while node != start:
            way = sum(ways_by_node[node]) - way
            visited.add(way)
            is_forward = endpoints[way][0] == node
            segments.append(paths[way][1:] if is_forward else paths[way][-2::-1])
            node = endpoints[way][1 if is_forward else 0]
        rings.append(np.concatenate(segments))
    return rings if all(len(ring) >= 4 for ring in rings) else None


def nest_rings(
    rings: list[np.ndarray], test_points: list[np.ndarray]
) -> tuple[list[list[np.ndarray]], int]:
    """Group rings into pieces (a shell followed by its holes) and return them with the shell count.

    A ring is contained in any other ring that covers all its ``test_points``, and is a hole if its nesting depth is
    odd. A hole that no shell covers, e.g. when two rings coincide, is appended as a separate piece after the shells.
    """
    if len(rings) == 1:
        return [rings], 1
    mins = np.array([ring.min(axis=0) for ring in rings])
    maxs = np.array([ring.max(axis=0) for ring in rings])
    enclosing = []
    for i, points in enumerate(test_points):
        candidates = np.flatnonzero(((mins <= mins[i]) & (maxs >= maxs[i])).all(axis=1))
        enclosing.append(
            [j for j in candidates.tolist() if j != i and _covers(rings[j], points)]
        )
    shells = {i: [ring] for i, ring in enumerate(rings) if len(enclosing[i]) % 2 == 0}
    orphan_holes = []
    for i, ring in enumerate(rings):
        if i in shells:
            continue
        if enclosing_shells := [j for j in enclosing[i] if j in shells]:
            shells[
                max(enclosing_shells, key=lambda shell: len(enclosing[shell]))
            ].append(ring)
        else:
            orphan_holes.append([ring])
    return [*shells.values(), *orphan_holes], len(shells)


def _covers(ring: np.ndarray, points: np.ndarray) -> bool:
    """Return whether all points are inside or on the ring. Each edge is tested only against points in its y range."""
    x, y = points[np.argsort(points[:, 1])].T
    edges = np.vstack([ring[:-1].T, ring[1:].T])
    starts = np.searchsorted(y, np.minimum(edges[1], edges[3]))
    counts = np.searchsorted(y, np.maximum(edges[1], edges[3]), side="right") - starts
    crossings = np.zeros(len(x), np.int64)
    on_ring = np.zeros(len(x), bool)
    for i, j in iter_index_pairs(starts, counts):
        candidates = edges[:, i]
        sides = side(candidates, x[j], y[j])
        ends_above = candidates[3] > y[j]
        on_ring[j[(sides == 0) & in_bbox(candidates, x[j], y[j])]] = True
        crossings += np.bincount(
            j[((candidates[1] > y[j]) != ends_above) & ((sides > 0) == ends_above)],
            minlength=len(x),
        )
    return bool((on_ring | (crossings % 2 == 1)).all())
