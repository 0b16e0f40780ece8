"""Exact clustering of documents whose sets have a Jaccard similarity at or above a threshold.

The caller defines how a text is converted to a set and which keys index that set. The remaining steps are shared:

1. A fixed-size sketch estimates element frequencies across all documents. It is only used to sort elements, rarest
   first, so estimation errors affect run time but never cause a missed link.
2. Identical sets are deduplicated into one node, which stores a prefix of its rarest elements. Similar sets have
   overlapping prefixes.
3. Postings are pruned if their key is unique, or if they occur too late in their set to start a sufficient overlap.
4. The remaining nodes are grouped into *units* by the longest posting lists. In an oversized unit, nodes connected to
   one pivot are resolved first, so a large group of near-duplicates takes time linear in its size.
5. The remaining candidates are verified exactly, tile by tile, and the links are merged into connected components.

Elements are 64-bit hashes. Only the texts of candidates are shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from mapslice.kernels.arrays import (
    iter_index_pairs,
    build_list_array,
    offsets,
    parent_indices,
    concat_ranges,
    split,
    flatten_lists,
)
from mapslice.llm.batches import (
    CHUNK_BYTES,
    chunk_by_size,
    segment_sums,
    split_text_batches,
)
from mapslice.llm.columns import look_up, text_or_empty
from mapslice.llm.linking import (
    LEFT,
    LINK_SCHEMA,
    PIVOT,
    RIGHT,
    WITHIN,
    blocks_needed,
    assign_tiles,
    build_link_batch,
    map_tiles,
    candidate_pair_mask,
    resolve_components,
)
from mapslice.runtime import (
    hint_shuffle_join,
    broadcast_keys_if_small,
    stage,
    stage_with_count,
    stage_keys,
)

SKETCH_BITS_CONF_KEY = "spark.mapslice.llm.sketchBits"
SHARED_PREFIX_ELEMENTS = 3  # In a large corpus, unrelated texts often share one rare element, but hardly ever three.
_DEFAULT_SKETCH_BITS = 22
_SKETCH_SLICES = 1024
_TYPICAL_SET_SIZE = 600
_SHORT_LIST_LENGTH = 32


class Postings(NamedTuple):
    """Posting rows ``(key, id, size, room, common)`` and the minimum keys a set shares with any match, by ``size``.

    ``room`` is the largest overlap for which the posting can be one of those shared keys. ``common`` is true if none of
    the posting's elements is rare.
    """

    rows: DataFrame
    n_shared: Column


@dataclass(frozen=True)
class SetJoinSpec:
    """The set representation and signature scheme for a set similarity join.

    :param sets_of: maps texts to sorted lists of distinct 64-bit elements.
    :param postings_of: maps nodes ``(id, size, prefix, n_rare, crowding)`` to their postings. The prefixes of similar
        sets contain the first ``SHARED_PREFIX_ELEMENTS`` elements that they share. The first ``n_rare`` elements of a
        prefix have posting lists of bounded length, and ``crowding`` estimates the total length of the prefix's lists.
    """

    threshold: Fraction
    sets_of: Callable[[pa.Array], pa.Array]
    postings_of: Callable[[DataFrame], Postings]


def exact_threshold(threshold: float) -> Fraction:
    """Convert a similarity threshold to an exact fraction, so that 4/5 meets a threshold of 0.8."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def element_postings(nodes: DataFrame, threshold: Fraction) -> Postings:
    """Build a plain inverted index with one posting per element of each set's prefix."""
    numerator, denominator = threshold.as_integer_ratio()
    rows = nodes.selectExpr(
        "id", "size", "n_rare", "posexplode(prefix) AS (i, key)"
    ).selectExpr(
        "key",
        "id",
        "size",
        f"size - greatest(i + 1 - {SHARED_PREFIX_ELEMENTS}, 0) AS room",
        "i >= n_rare AS common",
    )
    return Postings(
        rows,
        expr(
            f"least((size * {numerator} + {denominator - 1}) DIV {denominator}, {SHARED_PREFIX_ELEMENTS})"
        ),
    )


def document_row_key() -> Column:
    """Return a sortable key that is unique except for duplicate rows: the id with nulls last, then the text hash."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def cluster_by_similarity(
    docs: DataFrame, spec: SetJoinSpec, count_links: bool = False
) -> DataFrame:
    """Return each document's :func:`document_row_key` as ``row``, its set ``size``, and its cluster's ``first`` row.

    ``count_links`` adds ``n_links``, the number of other rows directly linked. No pair can then be skipped, so a group
    of near-duplicates takes quadratic time, distributed over all tasks. Empty sets are never linked.
    """
    texts = docs.select(document_row_key().alias("row"), text_or_empty().alias("text"))
    rows, sketch = _count_elements(texts, spec)
    nodes = _build_nodes(texts, spec, sketch)
    links = _find_links(texts, nodes, spec, count_links)
    clustered = look_up(rows, col("key"), resolve_components(nodes, links), "class")
    link_count_exprs = ["coalesce(class.n_links, 0) AS n_links"] if count_links else []
    return clustered.selectExpr(
        "row", "size", "coalesce(class.first, row) AS first", *link_count_exprs
    )


def _summarise_sets(
    rows: pa.RecordBatch, elements: np.ndarray, sizes: np.ndarray
) -> dict:
    digests = pa.array(map(xxhash.xxh3_128_digest, split(elements, sizes)), pa.binary())
    return {"row": rows["row"], "key": digests, "size": sizes}


def _summary_schema(texts: DataFrame) -> str:
    return f"row {texts.schema['row'].dataType.simpleString()}, key binary, size bigint"


def _compute_flat_sets(
    texts: pa.Array, spec: SetJoinSpec
) -> tuple[np.ndarray, np.ndarray]:
    elements, sizes = flatten_lists(spec.sets_of(texts))
    return elements.to_numpy(), sizes


def _count_elements(
    texts: DataFrame, spec: SetJoinSpec
) -> tuple[DataFrame, np.ndarray]:
    """Compute the set ``key`` and ``size`` for each ``row``, and the element frequency sketch, in one pass."""
    width = 1 << int(
        texts.sparkSession.conf.get(SKETCH_BITS_CONF_KEY, str(_DEFAULT_SKETCH_BITS))
    )
    slice_bytes = 8 * width // _SKETCH_SLICES

    def compress_counts(counts: np.ndarray) -> bytes:
        return pa.compress(counts.tobytes(), "zstd", asbytes=True)

    def decompress_counts(counts: bytes) -> np.ndarray:
        return np.frombuffer(pa.decompress(counts, slice_bytes, "zstd"), np.int64)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(width, np.int64)
        summary_batch = None
        for rows in split_text_batches(batches):
            elements, sizes = _compute_flat_sets(rows["text"], spec)
            np.add.at(counts, elements & (width - 1), 1)
            null_columns = {
                "slice": pa.nulls(len(rows), pa.int64()),
                "counts": pa.nulls(len(rows), pa.binary()),
            }
            yield (
                summary_batch := pa.record_batch(
                    _summarise_sets(rows, elements, sizes) | null_columns
                )
            )
        if summary_batch is not None:
            slices = enumerate(counts.reshape(_SKETCH_SLICES, -1))
            yield pa.RecordBatch.from_pylist(
                [{"slice": n, "counts": compress_counts(c)} for n, c in slices],
                summary_batch.schema,
            )

    def merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for record in (record for batch in batches for record in batch.to_pylist()):
            totals[record["slice"]] = totals.get(
                record["slice"], 0
            ) + decompress_counts(record["counts"])
        if totals:
            yield pa.record_batch(
                {
                    "slice": list(totals),
                    "counts": list(map(compress_counts, totals.values())),
                }
            )

    slice_fields = "slice bigint, counts binary"
    counted = stage(
        texts.mapInArrow(count_partition, f"{_summary_schema(texts)}, {slice_fields}"),
        "counted",
    )
    slices = (
        counted.where("slice IS NOT NULL")
        .select("slice", "counts")
        .repartition("slice")
    )
    sketch = np.zeros((_SKETCH_SLICES, width // _SKETCH_SLICES), np.int32)
    for slice_index, counts in slices.mapInArrow(merge_slices, slice_fields).collect():
        sketch[slice_index] = np.minimum(
            decompress_counts(counts), np.iinfo(np.int32).max
        )
    return counted.where("slice IS NULL").select("row", "key", "size"), sketch.ravel()


def _build_nodes(texts: DataFrame, spec: SetJoinSpec, sketch: np.ndarray) -> DataFrame:
    """Return one node per distinct non-empty set, with its ``first`` row, ``weight`` (row count) and prefix."""
    median_count = int(np.median(sketch))

    def compute_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in split_text_batches(batches):
            elements, sizes = _compute_flat_sets(rows["text"], spec)
            sort_keys = sketch[elements & (len(sketch) - 1)].astype(
                np.int64
            ) << 32 | np.arange(len(elements))
            for segment in split(sort_keys, sizes):
                segment.sort()
            min_overlap = -(
                -sizes * spec.threshold.numerator // spec.threshold.denominator
            )
            lengths = np.minimum(sizes, sizes - min_overlap + SHARED_PREFIX_ELEMENTS)
            counts, indices = np.divmod(
                sort_keys[concat_ranges(offsets(sizes)[:-1], lengths)], 1 << 32
            )
            prefix_columns = {
                "prefix": build_list_array(pa.array(elements[indices]), lengths),
                "n_rare": segment_sums(counts <= 2 * median_count + 64, lengths),
                "crowding": segment_sums(
                    np.maximum(counts - median_count - 1, 0), lengths
                ),
            }
            yield pa.record_batch(
                _summarise_sets(rows, elements, sizes) | prefix_columns
            ).filter(sizes > 0)

    set_columns = (
        first(name).alias(name) for name in ("size", "prefix", "n_rare", "crowding")
    )
    return stage(
        texts.mapInArrow(
            compute_prefixes,
            f"{_summary_schema(texts)}, prefix array<bigint>, n_rare bigint, crowding bigint",
        )
        .groupBy("key")
        .agg(F.min("row").alias("first"), count("*").alias("weight"), *set_columns)
        .withColumn("id", monotonically_increasing_id()),
        "sets",
    )


def _join_list_stats(postings: DataFrame, list_stats: DataFrame) -> DataFrame:
    """Join postings to their list statistics, staged because Spark cannot split a skewed join next to an aggregate."""
    return postings.join(hint_shuffle_join(stage(list_stats, "lists")), "key")


def _prune_postings(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(key, id, size, reach, list)`` for postings that may match another set of at most ``reach`` elements.

    ``list`` orders the posting lists by length. Only lists known to be short go through a window function.
    """
    numerator, denominator = threshold.as_integer_ratio()
    fields = [
        "key",
        "id",
        "size",
        f"room * {numerator + denominator} DIV {numerator} - size AS reach",
    ]
    rare = postings.where("NOT common").selectExpr(*fields)
    shared_rare = (
        rare.withColumn("n", count("*").over(Window.partitionBy("key")))
        .where("n > 1")
        .drop("n")
    )
    shared = stage(
        shared_rare.union(postings.where("common").selectExpr(*fields)), "postings"
    )
    stats = shared.groupBy("key").agg(
        count("*").alias("n"), F.min("size").alias("low"), F.max("reach").alias("high")
    )
    filtered = _join_list_stats(shared, stats.where("n > 1")).where(
        "reach >= low AND size <= high"
    )
    return stage(
        filtered.selectExpr("key", "id", "size", "reach", "struct(n, key) AS list"),
        "postings",
    )


def _assign_units(postings: DataFrame) -> DataFrame:
    """Assign each candidate a ``unit``: the key of the longest posting list of any node it shares a list with."""
    longest_list = F.max("list").alias("list")
    memberships = postings.select("key", "id")
    longest_by_id = stage_keys(postings.groupBy("id").agg(longest_list), "lists")
    longest_by_key = (
        memberships.join(longest_by_id, "id").groupBy("key").agg(longest_list)
    )
    return (
        _join_list_stats(memberships, longest_by_key)
        .groupBy("id")
        .agg(F.max("list")["key"].alias("unit"))
    )


def _find_links(
    texts: DataFrame, nodes: DataFrame, spec: SetJoinSpec, count_links: bool
) -> DataFrame:
    postings, n_shared = spec.postings_of(nodes)
    postings = _prune_postings(postings, spec.threshold)
    units = stage_keys(_assign_units(postings), "units")
    groups = _build_candidate_groups(postings.join(units, "id"), n_shared)
    candidate_keys = nodes.join(
        hint_shuffle_join(groups), "id", "left_semi"
    ).selectExpr("first AS row", "id", "weight")
    candidates = stage(
        texts.join(stage_keys(candidate_keys, "wanted"), "row")
        .drop("row")
        .dropDuplicates(["id"]),
        "candidates",
    )
    cost = greatest(col("size") / _TYPICAL_SET_SIZE, lit(1))

    def verify_tiles(assignments: DataFrame) -> DataFrame:
        tiled = candidates.join(
            stage_keys(assignments.select("id", "tile", "side"), "tiles"), "id"
        )
        return stage(
            map_tiles(
                tiled,
                lambda rows, tiles: _verify_candidates(rows, tiles, spec),
                LINK_SCHEMA,
            ),
            "links",
        )

    # The pivot is the member with the least unique content, which is likely the original the others derive from.
    members = groups.where(col("side") == WITHIN)
    large_groups = members.groupBy("group").agg(
        blocks_needed(texts.sparkSession, cost).alias("n_blocks"),
        expr("max_by(id, (reach / size, id)) AS pivot"),
    )
    large_groups, n_large = (
        (None, 0)
        if count_links
        else stage_with_count(large_groups.where("n_blocks > 1"), "crowds")
    )
    if not n_large:
        return verify_tiles(assign_tiles(groups, cost))

    large_groups = broadcast_keys_if_small(large_groups, n_large)
    pivot_links = verify_tiles(
        _assign_pivot_blocks(members.join(large_groups, "group"))
    )
    connected = pivot_links.join(large_groups, col("a") == col("pivot")).selectExpr(
        "b AS id", "group"
    )
    return pivot_links.union(
        verify_tiles(
            assign_tiles(_drop_connected_candidates(groups, connected.distinct()), cost)
        )
    )


def _drop_connected_candidates(groups: DataFrame, connected: DataFrame) -> DataFrame:
    """Regroup candidates to skip pairs whose members ``(id, group)`` are already known to be connected."""
    connected = stage_keys(connected.withColumn("settled", lit(True)), "settled")
    flagged = groups.join(connected, ["id", "group"], "left")
    mixed = flagged.groupBy("group").agg(
        expr("count(settled) BETWEEN 1 AND count(*) - 1 AS is_mixed")
    )
    bipartite_groups = flagged.join(
        stage_keys(mixed.where("is_mixed"), "mixed"), "group", "left_semi"
    ).withColumns(
        {
            "group": xxhash64("group"),
            "side": when(col("settled"), LEFT).otherwise(RIGHT),
        }
    )
    return flagged.where("settled IS NULL").unionByName(bipartite_groups)


def _assign_pivot_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each large group into blocks, replicating its pivot as the first member of every block."""
    blocks = (
        "IF(id = pivot, sequence(0, n_blocks - 1), array(pmod(xxhash64(id), n_blocks)))"
    )
    return members.selectExpr("*", f"explode({blocks}) AS block").selectExpr(
        "id",
        "xxhash64(group, block) AS tile",
        f"IF(id = pivot, {PIVOT}, {WITHIN}) AS side",
    )


def _build_candidate_groups(postings: DataFrame, n_shared: Column) -> DataFrame:
    """Return ``(id, size, reach, group, side)`` for nodes sharing enough posting lists within a unit or unit pair."""
    unit_stats = postings.groupBy("key", col("unit").alias("other")).agg(
        count("*").alias("n"), F.min("size").alias("low"), F.max("reach").alias("high")
    )
    group = expr("xxhash64(least(unit, other), greatest(unit, other)) AS group")
    side = expr(
        f"CASE WHEN unit < other THEN {LEFT} WHEN unit > other THEN {RIGHT} ELSE {WITHIN} END AS side"
    )
    return stage(
        _join_list_stats(postings, unit_stats)
        .where("reach >= low AND size <= high AND (unit != other OR n > 1)")
        .groupBy("id", "size", group, side)
        .agg(F.max("reach").alias("reach"), count("*").alias("n_lists"))
        .where(col("n_lists") >= n_shared),
        "meetings",
    )


def _verify_candidates(
    rows: pa.RecordBatch, tiles: list[slice], spec: SetJoinSpec
) -> Iterator[pa.RecordBatch]:
    numerator, denominator = spec.threshold.as_integer_ratio()
    sides = rows["side"].to_numpy()
    tile_bytes = segment_sums(
        pc.binary_length(rows["text"]).to_numpy(),
        [tile.stop - tile.start for tile in tiles],
    )

    def iter_adjacency_matrices() -> Iterator[tuple[slice, np.ndarray]]:
        for chunk in (
            tiles[chunk_slice] for chunk_slice in chunk_by_size(tile_bytes, CHUNK_BYTES)
        ):
            elements, sizes = _compute_flat_sets(
                rows["text"][chunk[0].start : chunk[-1].stop], spec
            )
            sizes_by_tile = split(sizes, [tile.stop - tile.start for tile in chunk])
            for tile, sizes, tile_elements in zip(
                chunk, sizes_by_tile, split(elements, list(map(np.sum, sizes_by_tile)))
            ):
                overlap = overlaps(tile_elements, sizes)
                yield tile, (
                    overlap * denominator
                    >= (sizes[:, None] + sizes - overlap) * numerator
                ) & candidate_pair_mask(sides[tile])

    yield build_link_batch(rows, iter_adjacency_matrices())


def overlaps(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the intersection size for each pair of different sets.

    Short posting lists are scanned pair by pair; long ones use matrix multiplication.
    """
    order = np.argsort(elements, kind="stable")
    set_ids = parent_indices(sizes)[order]
    elements = elements[order]
    bounds = np.concatenate(
        [[0], np.flatnonzero(elements[1:] != elements[:-1]) + 1, [len(elements)]]
    )
    lengths = np.diff(bounds)
    next_pos = np.arange(1, len(elements) + 1)
    is_long = np.repeat(lengths > _SHORT_LIST_LENGTH, lengths)

    counts = np.zeros(len(sizes) ** 2, np.int64)
    for left, right in iter_index_pairs(
        next_pos, np.where(is_long, 0, np.repeat(bounds[1:], lengths) - next_pos)
    ):
        np.add.at(counts, set_ids[left] * len(sizes) + set_ids[right], 1)
    counts = counts.reshape(len(sizes), -1)
    long_lengths = lengths[lengths > _SHORT_LIST_LENGTH]
    incidence = np.zeros((len(sizes), len(long_lengths)), np.float32)
    incidence[set_ids[is_long], parent_indices(long_lengths)] = 1
    return counts + counts.T + (incidence @ incidence.T).astype(np.int64)
