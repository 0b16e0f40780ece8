"""Merge diffs into element tables. The backlog is deduplicated to one change per element before any join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from mapslice import schema
from mapslice.operators.area_index import AreaIndex
from mapslice.operators.elements import (
    KEY,
    TYPED_KEY,
    Elements,
    filter_by_element_type,
    explode_way_nodes,
)
from mapslice.operators.spatial_join import locate_points
from mapslice.runtime import hint_shuffle_join, stage, stage_keys, union_all


def pending(changes: DataFrame, state: DataFrame) -> DataFrame:
    """Return the changes whose ``seq`` is greater than their mirrored dataset's ``last_seq`` cursor."""
    cursors = state.select("dataset", "last_seq")
    return changes.join(cursors, "dataset").where("seq > last_seq")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each element by ``(seq, change_no)``, regardless of version or arrival order.

    On a stream this is a stateful aggregation, so a late-arriving change cannot overwrite a newer one.
    """
    value_cols = [
        name
        for name in ("seq", "op", *schema.ELEMENT_FIELDS)
        if name in changes.columns and name != "id"
    ]
    latest_change = max_by(struct(*value_cols), struct("seq", "change_no"))
    return (
        changes.groupBy(TYPED_KEY)
        .agg(latest_change.alias("last"))
        .select(*TYPED_KEY, "last.*")
    )


def select_upserts(latest_changes: DataFrame) -> DataFrame:
    return latest_changes.where("op != 'delete'")


def apply_changes(elements: Elements, latest_changes: DataFrame) -> Elements:
    """Apply the output of :func:`get_latest_changes` to ``elements`` as deletes and full-row upserts.

    ``latest_changes`` is read several times, so stage it first.
    """
    unchanged = elements.without(latest_changes)
    upserts = Elements.split(select_upserts(latest_changes))
    return Elements(*(old.unionByName(new) for old, new in zip(unchanged, upserts)))


def backlog_by_dataset(changes: DataFrame) -> DataFrame:
    """Return ``n_diffs`` and ``newest_seq`` for each dataset with pending changes."""
    return changes.groupBy("dataset").agg(
        count_distinct("seq").alias("n_diffs"), F.max("seq").alias("newest_seq")
    )


def check_cleanup_due(state: DataFrame, changes: DataFrame, interval: int) -> DataFrame:
    """Return whether a cleanup ``is_due`` for each mirror after its pending diffs, and its counter (reset if due)."""
    diffs_since_cleanup = expr("coalesce(since_cleanup, 0) + coalesce(n_diffs, 0)")
    return state.join(
        backlog_by_dataset(pending(changes, state)), "dataset", "left"
    ).select(
        "dataset",
        coalesce("n_diffs", lit(0)).alias("n_diffs"),
        (diffs_since_cleanup >= interval).alias("is_due"),
        when(diffs_since_cleanup >= interval, 0)
        .otherwise(diffs_since_cleanup)
        .alias("since_cleanup"),
    )


def compute_net_changes(elements: Elements, changes: DataFrame) -> DataFrame:
    """Compute the backlog's net operation on each element: ``create``, ``modify``, ``delete`` or ``none``."""
    backlog = (
        changes.select(
            *TYPED_KEY,
            "seq",
            "change_no",
            "version",
            (col("op") == "delete").alias("deletes"),
        )
        .distinct()
        .groupBy(TYPED_KEY)
        .agg(
            count("*").alias("n_changes"),
            F.min("seq").alias("first_seq"),
            F.max(struct("seq", "change_no", "version", "deletes")).alias("last"),
        )
    )
    backlog = stage_keys(backlog, "backlog")
    stored = (
        elements.only(backlog)
        .stacked()
        .select(*TYPED_KEY, col("version").alias("old_version"))
    )
    return backlog.join(
        stored.withColumn("is_stored", lit(True)), TYPED_KEY, "left"
    ).selectExpr(
        *TYPED_KEY,
        "n_changes",
        "first_seq",
        "last.seq AS final_seq",
        "old_version",
        "last.version AS new_version",
        "if(is_stored, if(last.deletes, 'delete', 'modify'), if(last.deletes, 'none', 'create')) AS net_op",
    )


def count_changes_by_area(
    elements: Elements, changes: DataFrame, index: AreaIndex
) -> DataFrame:
    """Return ``node_changes``, ``way_changes`` and ``last_edit`` for each area affected by the changes.

    A node counts in the areas of its old and new positions, and a way in the areas of its old and new nodes, so an
    extract is also refreshed when an element moves out of it. Nodes and old ways are reduced to distinct areas before
    they are joined to the changes, which avoids join fan-out for frequently changed elements.
    """
    changes = changes.where("element_type IN ('node', 'way')")
    node_changes = filter_by_element_type(changes, "node")
    way_changes = filter_by_element_type(changes, "way")
    old_refs = explode_way_nodes(
        elements.ways.join(
            stage_keys(way_changes.select(KEY).distinct(), "ways"), KEY, "left_semi"
        )
    )
    edit_cols = ["element_type", "change_no", "edited_at"]
    new_refs = union_all(
        [
            node_changes.withColumn("ref", col("id")),
            explode_way_nodes(way_changes, *edit_cols),
        ]
    )

    node_keys = (
        union_all([new_refs, old_refs]).selectExpr("dataset", "ref AS id").distinct()
    )
    positions = union_all(
        [
            elements.nodes.join(stage_keys(node_keys, "nodes"), KEY, "left_semi"),
            node_changes,
        ]
    )
    located = locate_points(positions.select(*KEY, "lon", "lat"), index)
    node_areas = hint_shuffle_join(
        stage(
            located.selectExpr("dataset", "id AS ref", index.key).distinct(),
            "node-areas",
        )
    )

    old_areas = (
        old_refs.join(node_areas, ["dataset", "ref"]).select(*KEY, index.key).distinct()
    )
    area_changes = union_all(
        [
            new_refs.join(node_areas, ["dataset", "ref"]),
            way_changes.join(hint_shuffle_join(old_areas), KEY),
        ]
    )
    return (
        area_changes.select(index.key, *edit_cols)
        .distinct()
        .groupBy(index.key)
        .agg(
            count_if(col("element_type") == "node").alias("node_changes"),
            count_if(col("element_type") == "way").alias("way_changes"),
            F.max("edited_at").alias("last_edit"),
        )
    )
