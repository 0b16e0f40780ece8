"""Build the features for a set of elements, either in full or incrementally from changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, lit

from mapslice.functions.arrays import size_or_zero
from mapslice.operators import assemble, repair
from mapslice.operators.elements import (
    BY_ID,
    BY_REF,
    KEY,
    TYPED_KEY,
    Elements,
    key_by_ref,
    filter_by_element_type,
    explode_relation_members,
    explode_way_nodes,
)
from mapslice.runtime import (
    keys_fit_broadcast,
    hint_shuffle_join,
    stage,
    stage_keys,
    stage_with_metrics,
    union_all,
)


def build_shapes(
    elements: Elements, lookup: Elements | None = None, repair_polygons: bool = False
) -> DataFrame:
    """Build the shapes of ``elements``, resolving nodes and member ways against ``lookup`` (default: ``elements``).

    Self-intersecting polygons are left unchanged unless ``repair_polygons`` is set.
    """
    nodes, ways, relations = elements
    lookup = lookup or elements
    # Join paths to their usage while they are still partitioned by way, so only member paths are shuffled again.
    way_usage = hint_shuffle_join(_get_way_usage(ways, relations))
    paths_with_usage = stage(
        assemble.way_paths(lookup.ways, lookup.nodes).join(way_usage, BY_ID, "left"),
        "way-paths",
    )
    paths, member_paths = (
        df.drop("drawn_with", "is_member")
        for df in (paths_with_usage, paths_with_usage.where("is_member"))
    )
    shape_dfs = [
        assemble.build_point_shapes(nodes),
        assemble.build_path_shapes(
            paths_with_usage.withColumn("tags", explode("drawn_with"))
        ),
        assemble.build_relation_shapes(relations, member_paths),
    ]
    shapes = union_all(shape_dfs).select(assemble.SHAPE_COLUMNS)
    if repair_polygons:
        return repair.apply_repairs(
            shapes, stage(repair.repair_shapes(ways, relations, paths), "repairs")
        )
    return shapes


def _get_way_usage(ways: DataFrame, relations: DataFrame) -> DataFrame:
    """Return each way's feature tags (``drawn_with``) and whether it belongs to a feature relation (``is_member``)."""
    tagged_ways = ways.where(assemble.has_layer_tag("line")).select(*KEY, "tags")
    members = explode_relation_members(
        assemble.filter_feature_relations(relations), "way"
    ).selectExpr("dataset", "ref AS id")
    grouped = union_all([tagged_ways, members]).repartition(*BY_ID).groupBy(BY_ID)
    return grouped.agg(
        collect_list("tags").alias("drawn_with"), expr("any(tags IS NULL) AS is_member")
    )


def find_affected_elements(updated: Elements, changed_keys: DataFrame) -> DataFrame:
    """Return the keys of changed elements, ways that reference a changed node, and relations with an affected way."""

    def add_parent_keys(
        keys: DataFrame, child_type: str, refs: DataFrame, parent_type: str
    ) -> DataFrame:
        parents = refs.join(
            key_by_ref(filter_by_element_type(keys, child_type)), BY_REF, "left_semi"
        )
        parent_keys = parents.select(
            "dataset", lit(parent_type).alias("element_type"), "id"
        )
        return stage_keys(
            parent_keys.unionByName(keys.select(TYPED_KEY)).distinct(), "affected"
        )

    keys_with_ways = add_parent_keys(
        changed_keys, "node", explode_way_nodes(updated.ways), "way"
    )
    return add_parent_keys(
        keys_with_ways,
        "way",
        explode_relation_members(updated.relations, "way"),
        "relation",
    )


def rebuild_shapes(
    updated: Elements, affected_keys: DataFrame, repair_polygons: bool = False
) -> DataFrame:
    """Rebuild shapes for only the elements in ``affected_keys``.

    The required ways and nodes are filtered by key first, so for a typical diff the mirror is only scanned and
    just the matching rows are shuffled.
    """
    targets = updated.only(affected_keys)
    members = explode_relation_members(targets.relations, "way").selectExpr(
        "dataset", "ref_type AS element_type", "ref AS id"
    )
    way_keys = stage_keys(
        members.unionByName(filter_by_element_type(affected_keys, "way")).distinct(),
        "needed-ways",
    )
    ways, metrics = stage_with_metrics(
        updated.only(way_keys).ways, "picked-ways", n_refs=F.sum(size_or_zero("nodes"))
    )
    nodes = updated.nodes
    # Pre-filter only if the keys can be broadcast; a shuffle would cost as much as the join it is meant to speed up.
    if keys_fit_broadcast(nodes.sparkSession, metrics["n_refs"] or 0):
        node_keys = explode_way_nodes(ways).selectExpr(
            "dataset", "'node' AS element_type", "ref AS id"
        )
        nodes = updated.only(stage_keys(node_keys.distinct(), "needed-nodes")).nodes
    lookup = Elements(nodes, ways, targets.relations)
    return build_shapes(
        targets._replace(ways=lookup.only(affected_keys).ways), lookup, repair_polygons
    )


def feature_keys(affected_keys: DataFrame, layer: str) -> DataFrame:
    """Map element keys to a layer's ``(dataset, osm_id)`` keys. A way can move between lines and polygons."""
    layer_keys = affected_keys.where(
        (col("element_type") == "node") == (layer == "point")
    )
    return layer_keys.selectExpr(
        "dataset", "if(element_type = 'relation', -id, id) AS osm_id"
    )
