"""Find and prune orphaned elements, and audit dangling references.

Regional diffs include ways and relations from outside the region, whose nodes the mirror never receives. These
accumulate and are pruned periodically. Nodes are never pruned, and no feature depends on an orphan.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, posexplode_outer

from mapslice.functions.arrays import size_or_zero
from mapslice.operators.elements import (
    BY_REF,
    KEY,
    TYPED_KEY,
    Elements,
    key_by_ref,
    filter_by_element_type,
)
from mapslice.runtime import hint_shuffle_join, stage, stage_keys, tasks_sized_for


def _explode_references(elements: Elements) -> DataFrame:
    """Explode ways and relations into ``position``, ``ref_type`` and ``ref``; an empty list yields one null row."""
    ways = elements.ways.select(
        *KEY, size_or_zero("nodes").alias("n_refs"), posexplode_outer("nodes")
    )
    relations = elements.relations.select(
        *KEY, size_or_zero("members").alias("n_refs"), posexplode_outer("members")
    )
    common_cols = (*KEY, "n_refs", "pos AS position")
    return ways.selectExpr(
        *common_cols, "'way' AS element_type", "'node' AS ref_type", "col AS ref"
    ).unionByName(
        relations.selectExpr(
            *common_cols,
            "'relation' AS element_type",
            "col.type AS ref_type",
            "col.ref AS ref",
        )
    )


def list_orphans(elements: Elements) -> DataFrame:
    """List what a cleanup would delete: ways with no existing nodes, then relations with no remaining members.

    A relation is ``orphan_by_id`` if no member matches a node or non-orphaned way by id, and ``orphan_by_type`` if
    none matches by both id and type. Neither rule traverses nested relations.
    All references are joined to the nodes once; only relations with no existing node member are then joined to ways.
    """

    def find_unmatched(
        refs: DataFrame, target_type: str, targets: DataFrame, *extra_cols: str
    ) -> DataFrame:
        return (
            refs.join(
                hint_shuffle_join(key_by_ref(targets, lit(target_type).alias("found"))),
                BY_REF,
                "left",
            )
            .groupBy(*TYPED_KEY, "n_refs", *extra_cols)
            .agg(
                expr(f"count(found) = 0 AS no_{target_type}"),
                expr("count_if(found = ref_type) = 0 AS orphan_by_type"),
            )
            .where("orphan_by_type")
        )

    refs = _explode_references(elements)
    candidates = stage_keys(
        find_unmatched(refs, "node", elements.nodes).drop("orphan_by_type"), "doubtful"
    )
    orphan_ways = filter_by_element_type(candidates, "way")
    members = hint_shuffle_join(filter_by_element_type(refs, "relation")).join(
        candidates.drop("n_refs"), TYPED_KEY
    )
    orphan_relations = find_unmatched(
        members, "way", elements.ways.join(orphan_ways, KEY, "left_anti"), "no_node"
    )
    return orphan_ways.selectExpr(
        *TYPED_KEY, "n_refs", "true AS orphan_by_id", "true AS orphan_by_type"
    ).unionByName(
        orphan_relations.selectExpr(
            *TYPED_KEY, "n_refs", "no_node AND no_way AS orphan_by_id", "orphan_by_type"
        )
    )


def prune_orphans(
    elements: Elements,
    by_type: bool = False,
    condition: Column | str = "true",
    among: Collection[str] | None = None,
) -> Elements:
    """Remove orphans from the datasets matching ``condition``, optionally limited to those listed in ``among``.

    This operation is idempotent.
    """
    selected = (elements if among is None else elements.of_datasets(among)).where(
        condition
    )
    orphans = list_orphans(selected).where(
        "orphan_by_type" if by_type else "orphan_by_id"
    )
    return elements.without(stage_keys(orphans.select(TYPED_KEY), "orphans"))._replace(
        nodes=elements.nodes
    )


def audit_references(elements: Elements) -> DataFrame:
    """Report ways and relations with dangling references, and how many of those resolve in another dataset."""
    refs = _explode_references(elements).where("n_refs > 0")
    existing = key_by_ref(elements.stacked(), col("element_type").alias("ref_type"))
    ref_key = ["ref_type", "ref"]
    with tasks_sized_for(*elements):
        missing_refs = stage(
            refs.join(hint_shuffle_join(existing), ["dataset", *ref_key], "left_anti"),
            "missing",
        )
        missing_keys = stage_keys(missing_refs.select(ref_key).distinct(), "sought")
        other_dataset_keys = stage_keys(
            existing.select(ref_key)
            .join(missing_keys, ref_key, "left_semi")
            .distinct(),
            "elsewhere",
        )
        report = (
            missing_refs.join(
                other_dataset_keys.withColumn("elsewhere", lit(True)), ref_key, "left"
            )
            .groupBy(*TYPED_KEY, "n_refs")
            .agg(
                count("*").cast("int").alias("n_missing"),
                count("elsewhere").cast("int").alias("n_elsewhere"),
                (F.min("position") + 1).alias("first_missing_pos"),
            )
        )
        return stage(report, "audit")
