"""Test feature building, orphan pruning and graph traversal on handcrafted OSM elements."""

import random

import pytest

from mapslice.operators import cleanup, features, networks
from mapslice.plans import catalog, sql
from mapslice.sources.tables import read_elements
from tests.brute_force.queries import Expected, components
from tests.builders import box, element_tables, node, relation, way, write_tables
from tests.compare import assert_same_rows, collect_rows, run_sql


def square(first_id: int, west: float, east: float) -> list[dict]:
    return [
        node(first_id + i, x, y)
        for i, (x, y) in enumerate(box(west, west, east, east)[:4])
    ]


@pytest.fixture(scope="module")
def outlines(spark, tmp_path_factory) -> str:
    area_tags = {"type": "multipolygon", "natural": "water"}
    tables = element_tables(
        *square(10, 0, 9),
        *square(20, 1, 8),
        *square(30, 2, 7),
        *square(40, 3, 6),
        *square(50, 9, 10),
        way(1, [10, 11, 12]),
        way(2, [10, 13, 99, 12]),
        way(3, [20, 21, 22, 23, 20]),
        way(4, [30, 31, 32, 33, 30]),
        way(5, [40, 41, 42, 43, 40]),
        way(6, [12, 51, 52, 53, 12]),
        way(7, [10, 11]),
        way(8, [11, 10]),
        way(9, [40, 43, 42, 41, 40]),
        way(20, [10, 12, 11, 13, 10], building="yes"),
        way(21, [99, 10, 11, 12, 99], building="yes"),
        way(22, [10, 11, 11, 12, 10], natural="coastline", area="yes"),
        way(23, [10, 99], highway="primary"),
        way(24, [10, 11], highway="trunk_link", layer="-2", bridge="yes", railway=""),
        relation(1, "w5 w2 w4 w1 w3 w1 n10", **area_tags),
        relation(2, "w1 w2 w6", **area_tags),
        relation(3, "w7 w8", type="boundary", name="too thin"),
        relation(4, "w3 w98", type="boundary", name="incomplete"),
        relation(5, "w5 w9", **area_tags),
        relation(6, "w3", type="multipolygon"),
        relation(7, "w8 w7 w8 w23", type="route", railway="rail"),
    )
    return write_tables(tmp_path_factory.mktemp("outlines"), **tables)


@pytest.mark.parametrize(
    "name",
    [
        "build_relation_areas",
        "build_relation_lines",
        "build_roads",
        "audit_way_geometry",
    ],
)
def test_edge_case_geometries_match_brute_force(spark, outlines, name):
    assert_same_rows(
        catalog()[name](spark, outlines), getattr(Expected(outlines), name)()
    )


def test_assigns_holes_to_innermost_shell_and_repairs_invalid_polygons(spark, outlines):
    shapes = features.build_shapes(
        read_elements(spark, outlines), repair_polygons=True
    ).where("geom_layer = 'polygon'")
    min_vertices = {
        row.osm_id: sorted([min(ring)[:] for ring in part] for part in row.geom.pieces)
        for row in shapes.collect()
    }
    assert min_vertices == {
        -1: [[(0, 0), (1, 1)], [(2, 2), (3, 3)]],
        -2: [[(0, 0)], [(9, 9)]],
        20: [[(0, 0)], [(4.5, 4.5)]],
    }


@pytest.mark.parametrize(("by_type", "relations"), [(False, [20, 22]), (True, [20])])
def test_orphans_are_pruned(spark, tmp_path, by_type, relations):
    tables = element_tables(
        node(1, 0, 0),
        node(2, 0, 0),
        node(98, 0, 0) | {"dataset": "other"},
        way(10, [1, 2]),
        way(11, [99, 2]),
        way(12, [98, 99]),
        way(13, []),
        relation(20, "w10"),
        relation(21, "w12"),
        relation(22, "w1"),
        relation(23, "r20"),
        relation(24, ""),
    )
    pruned = cleanup.prune_orphans(
        read_elements(spark, write_tables(tmp_path, **tables)), by_type
    )
    assert sorted(row.id for row in pruned.stacked().collect()) == [
        1,
        2,
        10,
        11,
        *relations,
        98,
    ]


@pytest.mark.parametrize("name", ["relation_closure", "prune_relations_transitive"])
def test_long_chains_and_cycles_of_relations(spark, tmp_path, name):
    rng = random.Random(3)
    chain = [relation(n, f"r{n + 1} r{n + 1}") for n in range(1, 70)] + [
        relation(70, "w1 w2")
    ]
    random_graph = [
        relation(n, " ".join(f"r{rng.randint(65, 130)}" for _ in range(n % 4)))
        for n in range(71, 125)
    ]
    cycles = [
        relation(200, "r200"),
        relation(201, "r202"),
        relation(202, "r203 r201"),
        relation(203, "r201"),
    ]
    input_dir = write_tables(
        tmp_path,
        **element_tables(node(1, 0, 0), way(1, [1]), *chain, *random_graph, *cycles),
    )
    assert_same_rows(
        catalog()[name](spark, input_dir), run_sql(sql.load_statement(name), input_dir)
    )


def test_connected_components_span_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ids = random.Random(5).sample(range(10_000), 300)
    edges = [
        (a, b) for i, (a, b) in enumerate(zip(ids[:200], ids[1:200])) if i % 70
    ] + [(ids[200], b) for b in ids[200:]]
    result = networks.connected_components(
        spark.createDataFrame(
            [("d", *edge) for edge in edges], "scope string, a long, b long"
        )
    )
    expected = components(
        {vertex: [edge for edge in edges if vertex in edge] for vertex in ids[1:]}
    )
    actual = components(
        {
            vertex: [leader]
            for vertex, leader in collect_rows(result.select("id", "leader"))
        }
    )
    assert sorted(map(sorted, actual)) == sorted(map(sorted, expected))
