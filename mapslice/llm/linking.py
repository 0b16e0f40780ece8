"""Compute connected components from candidate groups without materialising each group's pairs as rows.

Each group is split into blocks of bounded load. A *tile* is a single block or a pair of blocks, compared as a matrix
within one task. The task emits only a spanning forest and each item's link count.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from mapslice.llm.batches import rebatch_by_group
from mapslice.operators.networks import connected_components
from mapslice.runtime import stage, stage_keys

# Values of ``side``: LEFT items are compared with RIGHT items; PIVOT and WITHIN items are compared with all others.
PIVOT, WITHIN, LEFT, RIGHT = -1, 0, 1, 2
LINK_SCHEMA = "a bigint, b bigint, n_links bigint"
BLOCK_ROWS_CONF_KEY = "spark.mapslice.llm.blockRows"
_DEFAULT_BLOCK_ROWS = 400


def blocks_needed(spark: SparkSession, load: Column) -> Column:
    """Return an aggregate expression for the block count. ``load`` is 1 per item, or more for unusually large items."""
    return ceil(
        F.sum(load) / int(spark.conf.get(BLOCK_ROWS_CONF_KEY, str(_DEFAULT_BLOCK_ROWS)))
    )


def assign_tiles(candidates: DataFrame, load: Column) -> DataFrame:
    """Replicate staged ``(id, group, side)`` rows so that each candidate pair is compared in exactly one ``tile``.

    Skewed groups are split across tasks according to :func:`blocks_needed`.
    """
    side = col("side")
    skewed_groups = candidates.groupBy("group").agg(
        blocks_needed(candidates.sparkSession, when(side != RIGHT, load)).alias(
            "n_left"
        ),
        blocks_needed(candidates.sparkSession, when(side != LEFT, load)).alias(
            "n_right"
        ),
    )
    skewed_groups = stage_keys(
        skewed_groups.where("n_left > 1 OR n_right > 1"), "crowded"
    )
    n_own_blocks = coalesce(
        when(side == RIGHT, col("n_right")).otherwise(col("n_left")), lit(1)
    )
    n_other_blocks = coalesce(
        when(side == RIGHT, col("n_left")).otherwise(col("n_right")), lit(1)
    )
    block = pmod(xxhash64("id"), n_own_blocks)
    other_block = col("other")
    new_side = (
        when((side != WITHIN) | (block == other_block), side)
        .when(block < other_block, LEFT)
        .otherwise(RIGHT)
    )
    tile = when(new_side == RIGHT, xxhash64("group", other_block, block)).otherwise(
        xxhash64("group", block, other_block)
    )
    return (
        candidates.join(skewed_groups, "group", "left")
        .withColumn("other", explode(sequence(lit(0), n_other_blocks - 1)))
        .withColumns({"tile": tile, "side": new_side})
        .drop("group", "n_left", "n_right", "other")
    )


def map_tiles(
    tiled_df: DataFrame,
    func: Callable[[pa.RecordBatch, list[slice]], Iterable],
    fields: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles, passing the row slice of each tile. Each tile is sorted by side."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, tile_slices in rebatch_by_group(batches, "tile"):
            yield from func(batch, tile_slices)

    return (
        tiled_df.repartition("tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(process_partition, fields)
    )


def candidate_pair_mask(sides: np.ndarray) -> np.ndarray:
    """Return a boolean matrix marking the item pairs to compare in this tile."""
    mask = (sides[:, None] != sides) | (sides <= WITHIN)
    np.fill_diagonal(mask, False)
    return mask


def build_link_batch(
    items: pa.RecordBatch, matrices: Iterable[tuple[slice, np.ndarray]]
) -> pa.RecordBatch:
    """Build one ``LINK_SCHEMA`` row per linked item from ``(id, weight)`` tiles and their symmetric adjacency matrices.

    ``b`` is the item, ``a`` is the first item of its component within the tile, and ``n_links`` is the total weight of
    its neighbours.
    """
    ids = items["id"].to_numpy()
    weights = items["weight"].to_numpy()
    roots = ids.copy()
    n_links = np.zeros(len(ids), np.int64)
    for tile, adjacency in matrices:
        if adjacency.any():
            roots[tile], n_links[tile] = (
                ids[tile][_find_component_roots(adjacency)],
                adjacency @ weights[tile],
            )
    return pa.record_batch({"a": roots, "b": ids, "n_links": n_links}).filter(
        n_links > 0
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    roots = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if np.array_equal(min_roots, roots):
            return roots
        roots = min_roots[min_roots]


def resolve_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(key, first, n_links)`` for each node with links or duplicates, hinted for joining back to the rows.

    ``nodes`` has columns ``(id, key, first, weight)``, where each node represents ``weight`` identical rows. ``links``
    is the staged output of :func:`build_link_batch`. In the result, ``first`` is the minimum over the node's component.
    """
    component_roots = connected_components(
        links.selectExpr("'' AS scope", "a", "b")
    ).drop("scope")
    linked_nodes = (
        links.selectExpr("b AS id", "n_links")
        .unionByName(component_roots, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.sum("n_links").alias("n_links"), F.min("leader").alias("leader"))
    )
    members = stage(
        nodes.join(stage_keys(linked_nodes, "linked"), "id", "left")
        .selectExpr(
            "key",
            "first",
            "coalesce(leader, id) AS leader",
            "coalesce(n_links, 0) + weight - 1 AS n_links",
        )
        .where("n_links > 0"),
        "members",
    )
    representatives = stage_keys(
        members.groupBy("leader").agg(F.min("first").alias("first")), "firsts"
    )
    return stage_keys(
        members.drop("first")
        .join(representatives, "leader")
        .select("key", "first", "n_links"),
        "classes",
    )
