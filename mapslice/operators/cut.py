"""Extract an area from the raw elements so that it can be imported on its own."""

from pyspark.sql import DataFrame

from mapslice.operators.area_index import AreaIndex
from mapslice.operators.elements import (
    KEY,
    TYPED_KEY,
    Elements,
    key_by_ref,
    explode_relation_members,
    explode_way_nodes,
)
from mapslice.operators.spatial_join import locate_points
from mapslice.runtime import hint_shuffle_join, stage_keys, union_all


def select_element_keys(elements: Elements, index: AreaIndex) -> DataFrame:
    """Select and stage the keys of the elements required for the indexed area, each with a ``reason``.

    The reason is ``inside`` for nodes in the area, ``has_node`` for ways that reference one, ``completes_way`` for
    those ways' other nodes (whether or not they exist), and ``has_member`` for relations that reference an inside
    node or a selected way. References are not followed any further.
    """

    def build_keys(df: DataFrame, element_type: str, reason: str) -> DataFrame:
        return df.selectExpr(
            "dataset",
            f"'{element_type}' AS element_type",
            "id",
            f"'{reason}' AS reason",
        ).distinct()

    def filter_refs_to(refs: DataFrame, targets: DataFrame) -> DataFrame:
        return refs.join(key_by_ref(targets), ["dataset", "ref"], "left_semi")

    nodes, ways, relations = elements
    inside_nodes = stage_keys(
        build_keys(
            locate_points(nodes.select(*KEY, "lon", "lat"), index), "node", "inside"
        ),
        "inside",
    )
    selected_ways = stage_keys(
        build_keys(
            filter_refs_to(explode_way_nodes(ways), inside_nodes), "way", "has_node"
        ),
        "ways",
    )
    way_nodes = explode_way_nodes(
        ways.join(selected_ways.select(KEY), KEY, "left_semi")
    ).selectExpr("dataset", "ref AS id")
    outside_nodes = way_nodes.join(inside_nodes.select(KEY), KEY, "left_anti")
    parents = filter_refs_to(
        explode_relation_members(relations, "node"), inside_nodes
    ).unionByName(
        filter_refs_to(explode_relation_members(relations, "way"), selected_ways)
    )
    key_dfs = [
        inside_nodes,
        selected_ways,
        build_keys(outside_nodes, "node", "completes_way"),
        build_keys(parents, "relation", "has_member"),
    ]
    return stage_keys(union_all(key_dfs), "chosen")


def with_selection_reasons(elements: Elements, selected_keys: DataFrame) -> DataFrame:
    """Return the key, ``version`` and ``reason`` of each selected element."""
    return hint_shuffle_join(elements.stacked().select(*TYPED_KEY, "version")).join(
        selected_keys, TYPED_KEY
    )
