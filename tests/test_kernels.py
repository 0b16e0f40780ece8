"""Property-based tests for the kernels that run inside Spark tasks. No Spark session is required."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mapslice.kernels import tangles, union_find
from mapslice.kernels.arrays import build_pieces_array
from tests.brute_force import planar
from tests.brute_force.planar import Shape
from tests.brute_force.queries import components

deterministic_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)

_coordinates = st.integers(0, 6).map(float)
closed_rings = st.lists(
    st.tuples(_coordinates, _coordinates), min_size=3, max_size=8
).map(lambda ring: [*ring, ring[0]])


@deterministic_settings
@given(st.lists(closed_rings, min_size=1, max_size=4))
def test_self_intersection_detection_matches_brute_force(rings):
    actual = tangles.is_tangled(
        build_pieces_array([None, *([[np.array(ring)]] for ring in rings)])
    )
    assert actual.to_pylist() == [False, *map(planar.crosses_itself, rings)]


@deterministic_settings
@given(st.lists(closed_rings, min_size=1, max_size=3))
def test_polygon_repair_follows_even_odd_rule(rings):
    (parts,) = tangles.untangle(
        build_pieces_array([[list(map(np.array, rings))]])
    ).to_pylist()
    original = Shape("polygon", [rings])
    repaired = Shape.of({"kind": "polygon", "pieces": parts})
    area = sum(
        planar.ring_area(shell) - sum(map(planar.ring_area, holes))
        for shell, *holes in repaired.pieces
    )
    assert float(area) == pytest.approx(
        sum(size for size, _ in planar.iter_trapezoids([original], 0, 6)), abs=1e-9
    )
    assert not any(
        planar.crosses_itself(ring) for part in repaired.pieces for ring in part
    )
    assert not any(
        planar.shares_area(Shape("polygon", [a]), Shape("polygon", [b]))
        for a, b in combinations(repaired.pieces, 2)
    )


@deterministic_settings
@given(
    st.lists(
        st.tuples(st.sampled_from("xy"), st.integers(-15, 15), st.integers(-15, 15)),
        min_size=1,
        max_size=40,
    )
)
def test_component_leader_is_lowest_ranked_vertex(edges):
    rows = [
        {"scope": scope, "a": a, "b": b, "rank_a": -a, "rank_b": -b}
        for scope, a, b in edges
    ]
    (actual,) = union_find.local_leaders(iter([pa.RecordBatch.from_pylist(rows)]))
    vertices = {(edge[0], vertex_id) for edge in edges for vertex_id in edge[1:]}
    expected = components(
        {
            v: [edge for edge in edges if edge[0] == v[0] and v[1] in edge[1:]]
            for v in vertices
        }
    )
    assert {tuple(row.values()) for row in actual.to_pylist()} == {
        (*v, max(component)[1]) for component in expected for v in component
    }
