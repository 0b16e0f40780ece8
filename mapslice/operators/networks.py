"""Connected components of road and waterway networks."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr

from mapslice.functions import geometry
from mapslice.functions.tags import tag
from mapslice.kernels import union_find
from mapslice.operators.elements import key_by_ref, explode_way_nodes
from mapslice.operators.profile import most_frequent_value
from mapslice.runtime import hint_shuffle_join, stage, stage_with_count, stage_keys

_VERTEX_KEY = ["scope", "id"]
_COMPONENT_KEY = ["scope", "component"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute ``(scope, id, leader)`` from edges ``(scope, a, b)``, with one leader per connected component.

    Isolated vertices are omitted. Each iteration contracts every vertex into the lowest-ranked vertex connected to
    it within any partition, then continues on the contracted graph. Ranks are hashes that change every iteration, so
    even a long chain shrinks by a constant factor. Edges are range-partitioned by id, which colocates neighbours
    without requiring all of a vertex's edges to be in one partition.
    """
    leader_mappings = []
    edges, n_edges = stage_with_count(edges.where("a != b"), "links")
    for iteration in itertools.count():
        if not n_edges:
            break
        leaders = stage_keys(
            edges.repartitionByRange("scope", "a", "b")
            .selectExpr(
                "*",
                f"xxhash64(a, {iteration}) AS rank_a",
                f"xxhash64(b, {iteration}) AS rank_b",
            )
            .mapInArrow(
                union_find.local_leaders, "scope string, id bigint, leader bigint"
            )
            .groupBy(_VERTEX_KEY)
            .agg(expr(f"min_by(leader, xxhash64(leader, {iteration})) AS leader")),
            "leaders",
        )
        leader_mappings.append(leaders)
        for endpoint in "ab":
            edges = edges.join(
                leaders.toDF("scope", endpoint, f"new_{endpoint}"), ["scope", endpoint]
            )
        contracted = edges.where("new_a != new_b").selectExpr(
            "scope", "least(new_a, new_b) a", "greatest(new_a, new_b) b"
        )
        edges, n_edges = stage_with_count(contracted.distinct(), "links")

    result = (
        leader_mappings.pop()
        if leader_mappings
        else edges.selectExpr("scope", "a AS id", "b AS leader")
    )
    for mapping in reversed(leader_mappings):
        resolved = mapping.join(
            result.toDF("scope", "leader", "final"), ["scope", "leader"], "left"
        )
        result = stage_keys(
            resolved.selectExpr(*_VERTEX_KEY, "coalesce(final, leader) AS leader"),
            "leaders",
        )
    return result


def link_by_shared_points(memberships: DataFrame) -> DataFrame:
    """Assign each id in ``(scope, id, point)`` to a ``component`` of ids connected by shared points.

    ``n_points`` counts each point under exactly one id. Ids that share a point are linked to the lowest id rather
    than pairwise, which keeps the edge count linear at high-degree junctions.
    """
    memberships = stage(memberships, "memberships")
    point_id_ranges = stage_keys(
        memberships.groupBy("scope", "point").agg(
            F.min("id").alias("a"), F.max("id").alias("last")
        ),
        "hubs",
    )
    edges = (
        hint_shuffle_join(memberships)
        .join(point_id_ranges.where("a != last"), ["scope", "point"])
        .selectExpr("scope", "a", "id AS b")
    )
    return stage(
        point_id_ranges.selectExpr("scope", "a AS id", "1 AS n_points")
        .unionByName(connected_components(edges), allowMissingColumns=True)
        .groupBy(_VERTEX_KEY)
        .agg(
            expr("coalesce(min(leader), id) AS component"),
            count("n_points").alias("n_points"),
        ),
        "components",
    )


def road_networks(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each road's network id (the lowest way id) and network size. Roads connect at shared nodes."""
    node_refs = explode_way_nodes(ways.where(tag("highway").isNotNull()))
    valid_refs = node_refs.join(
        hint_shuffle_join(key_by_ref(nodes)), ["dataset", "ref"], "left_semi"
    )
    roads = link_by_shared_points(
        valid_refs.selectExpr("dataset AS scope", "id", "ref AS point")
    )
    networks = roads.groupBy(_COMPONENT_KEY).agg(
        F.min("id").alias("network_id"),
        count("*").alias("n_ways"),
        F.sum("n_points").alias("n_nodes"),
    )
    return roads.join(stage_keys(networks, "networks"), _COMPONENT_KEY).selectExpr(
        "scope AS dataset", "id AS way_id", "network_id", "n_ways", "n_nodes"
    )


def river_systems(lines: DataFrame) -> DataFrame:
    """Return each waterway's river system, with the system's size and most frequent name.

    Waterways connect at identical vertices, including across datasets.
    """
    rivers = lines.where("waterway IS NOT NULL AND osm_id IS NOT NULL").selectExpr(
        "*", "'' AS scope", "osm_id AS id"
    )
    segments = link_by_shared_points(
        rivers.select(*_VERTEX_KEY, explode(geometry.vertices()).alias("point"))
    )
    names = (
        rivers.where("name IS NOT NULL")
        .select(*_VERTEX_KEY, "name")
        .distinct()
        .join(segments, _VERTEX_KEY)
        .groupBy("component", "name")
        .agg(count("*").alias("n_ids"))
        .groupBy("component")
        .agg(most_frequent_value("name", "n_ids").alias("system_name"))
    )
    systems = segments.groupBy("component").agg(
        F.min("id").alias("system_id"), count("*").alias("n_segments")
    )
    return segments.join(
        stage_keys(systems.join(names, "component", "left"), "systems"), "component"
    ).selectExpr("id AS osm_id", "system_id", "n_segments", "system_name")
