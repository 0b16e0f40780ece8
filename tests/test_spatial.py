"""Test spatial joins against hand-computed cases and brute force on a lattice with many shared edges and vertices."""

import math
import random
import struct

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from mapslice.operators import cover, nearest, spatial_join
from mapslice.operators.area_index import AreaIndex
from mapslice.operators.skew import ROWS_PER_KEY_SETTING
from mapslice.plans import catalog, inputs
from mapslice.runtime import BROADCAST_SETTING
from mapslice.sources.boundaries import BoundaryTable, read_boundaries
from mapslice.sources.tables import read_features, read_layer
from tests.brute_force import planar
from tests.brute_force.queries import Expected
from tests.builders import boundary, box, line, node, point, polygon, write_tables
from tests.compare import assert_same_rows, collect_rows

SQUARE_WITH_HOLE = [box(0, 0, 10, 10), box(4, 4, 6, 6)]


@pytest.fixture(scope="module")
def lattice(spark, tmp_path_factory) -> str:
    """Write random geometries on a 1/8-degree lattice so they often coincide with each other and the index grid."""
    rng = random.Random(7)

    def random_xy(origin=(0, 0), max_steps=8):
        return tuple(
            coordinate + rng.randint(-max_steps, max_steps) / 8 for coordinate in origin
        )

    def random_polygon(max_steps: int) -> list:
        (x, y), side = random_xy(), rng.randint(1, max_steps) / 8
        if rng.random() < 0.5:
            holes = (
                [box(x + 1 / 8, y + 1 / 8, x + side - 1 / 8, y + side - 1 / 8)]
                if side > 1 / 4
                else []
            )
            return [
                box(x, y, x + side, y + side)[:: rng.choice((1, -1))],
                *holes[: rng.randint(0, 1)],
            ]
        triangle = [
            (x, y),
            random_xy((x, y), max_steps),
            random_xy((x, y), max_steps),
            (x, y),
        ]
        return [triangle] if planar.ring_area(triangle) else random_polygon(max_steps)

    areas = [[random_polygon(8) for _ in range(rng.randint(1, 3))] for _ in range(10)]
    areas.append([[box(-1, -1, 0, 1)], [box(0, -1, 1, 0.5)]])
    shapes = [[random_polygon(rng.choice((1, 3, 8)))] for _ in range(70)] + [
        [[box(-3, -3, 3, 3)]],
        areas[-1],
    ]
    shapes += [[[ring]] for area in areas for ring in area[0]] + [
        area[:1] for area in areas
    ]
    linestrings = [
        [random_xy(start, steps) for _ in range(3)]
        for start, steps in ((random_xy(), n % 6 + 1) for n in range(80))
    ]

    def compute_area(parts: list) -> float:
        return float(
            sum(
                planar.ring_area(shell) - sum(map(planar.ring_area, holes))
                for shell, *holes in parts
            )
        )

    return write_tables(
        tmp_path_factory.mktemp("lattice"),
        boundaries=[
            boundary(id_offset + i, level, f"area {i % 9}", *parts, country="land")
            for id_offset, level in ((0, "province"), (100, "country"))
            for i, parts in enumerate(areas)
        ],
        layer_points=[
            point(i, *random_xy(max_steps=18), place="town") for i in range(200)
        ],
        layer_lines=[
            line(i % 70, linestring, highway="primary")
            for i, linestring in enumerate(linestrings)
        ],
        layer_polygons=[
            polygon(
                i % 90, *parts, way_area=compute_area(parts), landuse=f"use {i % 12}"
            )
            for i, parts in enumerate(shapes)
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "join_points",
        "join_lines",
        "join_polygons",
        "unassigned_features",
        "boundary_contacts",
        "polygon_nesting",
        "road_length_by_province",
    ],
)
def test_queries_on_coincident_geometries_match_brute_force(spark, lattice, name):
    assert_same_rows(
        catalog()[name](spark, lattice), getattr(Expected(lattice), name)()
    )


@pytest.mark.parametrize(
    ("cell_size", "broadcast_bytes"), [(1 / 16, 1 << 30), (4.0, 0)]
)
def test_result_is_independent_of_cell_size_and_join_strategy(
    spark, lattice, settings, cell_size, broadcast_bytes
):
    settings({BROADCAST_SETTING: broadcast_bytes})
    tables = Expected(lattice).tables
    index = inputs.level_index(spark, lattice, "province", cell_size=cell_size)
    joined_df = spatial_join.join_areas(
        read_features(spark, lattice).select("geom_layer", "osm_id", "geom"), index
    )
    expected = [
        (row.layer, row.osm_id, area.id)
        for row in tables.rows
        for area in tables.areas("province")
        if planar.belongs_to_area(row.shape, area.shape)
    ]
    assert_same_rows(joined_df.drop("geom"), expected)


def test_index_above_threshold_is_not_broadcast(spark, lattice, settings, capsys):
    settings({BROADCAST_SETTING: 100})
    points_df = spark.range(5).selectExpr("id / 8 AS lon", "0D AS lat")
    spatial_join.locate_points(
        points_df, inputs.level_index(spark, lattice, "province")
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_splitting_dense_cells_preserves_coverage(spark, lattice):
    index = inputs.level_index(spark, lattice, "province", cell_size=1.0)
    coverage_df = cover.coverage_by_area(
        read_layer(spark, lattice, "polygon"), index, "landuse", max_polygons=4
    )
    assert {row[:2]: row[2] for row in collect_rows(coverage_df)} == pytest.approx(
        Expected(lattice).true_landuse_cover(), rel=1e-4
    )


def test_splitting_dense_cells_preserves_nearest_line(spark, lattice):
    points_df, lines_df = (
        read_layer(spark, lattice, layer) for layer in ("point", "line")
    )
    assert_same_rows(
        nearest.find_nearest_lines(points_df, lines_df, 0.5, max_per_cell=8),
        Expected(lattice).places_near_main_roads(),
    )


def test_join_areas_matches_hand_computed_cases(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        boundaries=[boundary(1, "country", "square", SQUARE_WITH_HOLE)],
        layer_points=[
            point(1, 10, 5, name="in: on an edge"),
            point(2, 2, 4, name="in: level with the hole's edge"),
            point(3, 5, 5, name="near: in the hole"),
            point(4, 11, 5, name="near: at the radius"),
            point(5, 11, 11, name="out: beyond the rounded corner"),
        ],
        layer_lines=[
            line(1, [(-1, 2), (11, 2)], name="in: crosses without a vertex inside"),
            line(2, [(10, 10), (12, 12)], name="in: touches a corner"),
            line(3, [(9, 12), (12, 9)], name="near: only the extents overlap"),
        ],
        layer_polygons=[
            polygon(1, SQUARE_WITH_HOLE, name="in: the boundary itself"),
            polygon(2, [box(-1, -1, 11, 11)], name="in: holds the boundary"),
            polygon(3, [box(10, 0, 12, 2)], name="near: only touches"),
            polygon(4, [box(4, 4, 6, 6)], name="near: fills the hole"),
            polygon(5, [box(11, 0, 12, 2)], name="out: only touches the margin"),
        ],
    )
    features_df = read_features(spark, folder).select("geom_layer", "name", "geom")
    for radius, name_pattern in ((0, "^in"), (1, "^(in|near)")):
        joined_df = spatial_join.join_areas(
            features_df, inputs.level_index(spark, folder, "country", radius=radius)
        )
        assert_same_rows(
            joined_df.select("name"),
            features_df.where(col("name").rlike(name_pattern)).select("name"),
        )


def test_buffer_in_metres_spans_more_longitude_near_pole(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        boundaries=[boundary(1, "province", "shelf", [box(0, -88, 1, -87)])],
        layer_points=[
            point(1, 1.9, -87.5),
            point(2, 2.2, -87.5),
            point(3, 0.5, -86.96),
            point(4, 0.5, -86.95),
        ],
    )
    distances = {
        row.osm_id: row.distance_m
        for row in catalog()["join_buffered_metres"](spark, folder).collect()
    }
    cross_track_m = planar.EARTH_RADIUS * math.asin(
        math.cos(math.radians(87.5)) * math.sin(math.radians(0.9))
    )
    assert distances == pytest.approx(
        {1: cross_track_m, 3: planar.EARTH_RADIUS * math.radians(0.04)}, rel=1e-3
    )


@pytest.mark.parametrize(
    "name",
    ["join_points", "join_polygons", "unassigned_features", "road_length_by_province"],
)
def test_salting_skewed_blocks_preserves_results(spark, lattice, settings, name):
    settings({BROADCAST_SETTING: 0, ROWS_PER_KEY_SETTING: 3})
    assert_same_rows(
        catalog()[name](spark, lattice), getattr(Expected(lattice), name)()
    )


def test_index_uses_smaller_cells_for_detailed_boundaries(spark, tmp_path):
    circle = [
        (math.cos(step * math.tau / 4000) / 4, math.sin(step * math.tau / 4000) / 4)
        for step in (*range(4000), 0)
    ]
    index = inputs.level_index(
        spark,
        write_tables(tmp_path, boundaries=[boundary(1, "country", "atoll", [circle])]),
        "country",
    )
    assert index.tiles.agg(F.max(size("tile.edges"))).first()[0] < 100
    points_df = spark.range(-9, 10).selectExpr("id", "id / 32 AS lon", "0.1D AS lat")
    assert sorted(
        row.id for row in spatial_join.locate_points(points_df, index).collect()
    ) == list(range(-7, 8))


def test_reads_wkb_boundaries_with_custom_column_names(spark):
    ring = [coordinate for x, y in box(0, 0, 2, 1) for coordinate in (x, y, 99.0)]
    polygon_z = struct.pack(">BIII15d", 0, 1003, 1, 5, *ring)
    collection = (
        struct.pack("<BIII", 1, 0x20000007, 4326, 2)
        + struct.pack("<BI2d", 1, 1, 5, 5)
        + polygon_z
    )
    df = spark.createDataFrame(
        [(7, "Vale", "Land", collection), (8, "Void", None, None)],
        "gid int, n1 string, n0 string, wkb binary",
    )
    vale, void = (
        read_boundaries({"province": BoundaryTable(df, "n1", "n0", "gid", "wkb")})
        .orderBy("boundary_id")
        .collect()
    )
    assert (vale.name, vale.country, vale.n_dropped, vale.geom.pieces) == (
        "Vale",
        "Land",
        1,
        [[box(0, 0, 2, 1)]],
    )
    assert void.geom.pieces == []
    with pytest.raises(ValueError, match="unknown level"):
        read_boundaries({"county": BoundaryTable(df, "n1", "n0", "gid", "wkb")})


def test_rejects_negative_radius(spark, lattice):
    with pytest.raises(ValueError, match="radius"):
        AreaIndex.build(inputs.boundaries(spark, lattice), radius=-1)


@pytest.mark.parametrize(
    "name", ["join_points", "batch_export_countries", "stream_country_points"]
)
def test_point_in_polygon_is_exact_for_points_nearly_on_diagonal_edge(
    spark, tmp_path, name
):
    edge_points = [
        (round(0.1 + 0.006 * step, 7), round(0.2 + 0.009 * step, 7))
        for step in range(101)
    ]
    positions = edge_points + [(x, 2 * x) for x, _ in edge_points[:20]]
    triangles = [(0.1, 0.2), (0.7, 1.1), (0.7, 0.2), (0.1, 0.2)], [
        (0.1, 0.2),
        (0.7, 1.4),
        (0.1, 1.4),
        (0.1, 0.2),
    ]
    change_fields = {"seq": 1, "op": "create"}
    folder = write_tables(
        tmp_path,
        boundaries=[
            boundary(2 * n + i, level, f"land {n}", [ring])
            for n, ring in enumerate(triangles)
            for i, level in enumerate(("country", "province"))
        ],
        layer_points=[point(n, *xy) for n, xy in enumerate(positions)],
        map_changes=[
            node(n, *xy, place="town") | change_fields | {"change_no": n}
            for n, xy in enumerate(positions)
        ],
        mirror_state=[{"last_seq": 0}],
    )
    assert_same_rows(catalog()[name](spark, folder), getattr(Expected(folder), name)())
