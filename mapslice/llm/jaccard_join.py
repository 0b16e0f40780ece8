"""Exact, size-aware Jaccard similarity self-join on word n-grams.

Based on Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018). Small sets are numerous
and often mostly boilerplate, which makes their inverted lists long. They are instead indexed by every two-element
subset of their prefix, which is far more selective. Large sets have too many subsets to enumerate, so they use
single-element inverted lists. The size boundary between the two is chosen to minimise the estimated total cost.
"""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when, xxhash64

from mapslice.kernels.arrays import offsets, concat_ranges
from mapslice.llm.columns import look_up, unique_column_name
from mapslice.llm.set_join import (
    SHARED_PREFIX_ELEMENTS,
    Postings,
    SetJoinSpec,
    element_postings,
    exact_threshold,
    document_row_key,
    cluster_by_similarity,
)
from mapslice.llm.words import to_sorted_sets, hash_sequences, tokenize_whitespace
from mapslice.runtime import stage_keys

_ENTRIES_PER_POSTING = 20  # Shuffling one posting costs about as much as scanning this many inverted list entries.
_MAX_SIZE_BOUNDARY = 1000  # Larger sets have tens of thousands of subsets, so inverted lists are always cheaper.


def shingle_sets(texts: pa.Array, n_words: int) -> pa.Array:
    """Return the distinct hashed ``n_words``-word shingles of each text, after ASCII lowercasing.

    A text with at least one word but fewer than ``n_words`` produces a single shingle.
    """
    words = tokenize_whitespace(pc.ascii_lower(texts))
    padded_counts = np.maximum(words.per_text, n_words)
    starts = offsets(padded_counts)
    padded_hashes = np.zeros(starts[-1] + n_words, np.uint64)
    padded_hashes[concat_ranges(starts[:-1], words.per_text)] = words.hashes()
    shingles = hash_sequences(
        padded_hashes[shift : shift + starts[-1]] for shift in range(n_words)
    )
    shingle_counts = np.where(words.per_text > 0, padded_counts - n_words + 1, 0)
    return to_sorted_sets(
        shingles[concat_ranges(starts[:-1], shingle_counts)], shingle_counts
    )


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.8,
    n_words: int = 5,
    count_links: bool = False,
    boundary: int | None = None,
) -> DataFrame:
    """Cluster documents by Jaccard similarity and return ``(doc_id, n_shingles, component_id)`` for each row.

    Documents are linked when their similarity is greater than or equal to ``threshold``. ``component_id`` is the
    minimum id in the connected component, and is null only if all of the component's ids are null.

    ``count_links`` adds ``n_links``, which requires comparing every pair of near-duplicates. ``boundary`` is the
    minimum size of a large set. It defaults to a cost-based estimate and never affects the result.

    Null texts and texts without words are never linked. Each row is a separate document, even if its id is duplicated.
    Empty input returns an empty result. Other columns are not read, and long texts are not truncated.
    """
    clusters = _cluster_by_jaccard(docs, threshold, n_words, boundary, count_links)
    extra_cols = ["n_links"] if count_links else []
    return clusters.selectExpr(
        "row.doc_id", "size AS n_shingles", "first.doc_id AS component_id", *extra_cols
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, n_words: int = 5
) -> DataFrame:
    """Deduplicate documents, keeping one row with the minimum id per component (see :func:`jaccard_components`).

    All columns are preserved. Rows without words are never linked, so they are always kept.
    """
    clusters = _cluster_by_jaccard(docs, threshold, n_words).where("size > 0")
    dupes = clusters.groupBy(
        col("row").alias("key"), expr("row = first AS is_first")
    ).count()
    dupes = stage_keys(dupes.where("count > 1 OR NOT is_first"), "surplus")
    dupe_col = unique_column_name(docs, "surplus")
    flagged = look_up(docs, document_row_key(), dupes, dupe_col)
    deduplicated = flagged.where(col(dupe_col).isNull())
    if not dupes.where("is_first").isEmpty():
        deduplicated = deduplicated.union(
            flagged.where(col(dupe_col)["is_first"]).dropDuplicates([dupe_col])
        )
    return deduplicated.drop(dupe_col)


def _cluster_by_jaccard(
    docs: DataFrame,
    threshold: float,
    n_words: int,
    boundary: int | None = None,
    count_links: bool = False,
) -> DataFrame:
    min_sim = exact_threshold(threshold)

    def build_postings(nodes: DataFrame) -> Postings:
        size_boundary = (
            choose_size_boundary(nodes, min_sim) if boundary is None else boundary
        )
        list_postings, n_shared = _list_postings(nodes, min_sim, size_boundary)
        n_shared = when(col("size") < size_boundary, 1).otherwise(n_shared)
        return Postings(
            list_postings.union(_subset_postings(nodes, min_sim, size_boundary)),
            n_shared,
        )

    return cluster_by_similarity(
        docs,
        SetJoinSpec(min_sim, partial(shingle_sets, n_words=n_words), build_postings),
        count_links,
    )


def choose_size_boundary(nodes: DataFrame, threshold: Fraction) -> int:
    """Return the minimum size of a large set, chosen to maximise the savings of subset indexing over inverted lists."""
    size_stats = (
        nodes.where(col("size") < _MAX_SIZE_BOUNDARY)
        .groupBy("size")
        .agg(count("*"), F.sum("crowding"))
    )
    best_saving, saving, boundary = 0.0, 0.0, 1
    for size, n_sets, list_entries in sorted(size_stats.collect()):
        slack = size - math.ceil(size * threshold)
        n_lists = min(size, slack + SHARED_PREFIX_ELEMENTS)
        n_subsets = max(1, math.comb(min(size, slack + 2), 2))
        saving += n_sets * (n_lists - n_subsets) + list_entries / _ENTRIES_PER_POSTING
        if saving >= best_saving:
            best_saving, boundary = saving, size + 1
    return boundary


def _subset_postings(nodes: DataFrame, threshold: Fraction, boundary: int) -> DataFrame:
    """Index small sets by each pair of prefix elements that could be the first two shared with a matching set.

    Single elements are also indexed when an overlap of one can meet the threshold.
    """
    numerator, denominator = threshold.as_integer_ratio()
    return (
        nodes.where(col("size") < boundary)
        .selectExpr(
            "id", "size", "n_rare", "prefix", "posexplode(prefix) AS (j, second)"
        )
        .selectExpr(
            "*",
            f"posexplode(slice(prefix, 1, IF(size * {numerator} <= {denominator}, j + 1, j))) AS (i, element)",
        )
        .withColumns(
            {
                "key": xxhash64("element", "second"),
                "room": expr("size - j + IF(i < j, 1, 0)"),
            }
        )
        .where(f"room * {denominator} >= size * {numerator}")
        .selectExpr("key", "id", "size", "room", "i >= n_rare AS common")
    )


def _list_postings(nodes: DataFrame, threshold: Fraction, boundary: int) -> Postings:
    """Index large sets by each prefix element, including small sets only where they could still match a large set."""
    numerator, denominator = threshold.as_integer_ratio()
    postings, n_shared = element_postings(
        nodes.where(col("size") >= math.ceil(boundary * threshold)), threshold
    )
    can_match_large = (
        f"room * {numerator + denominator} >= (size + {boundary}) * {numerator}"
    )
    return Postings(
        postings.where(f"size >= {boundary} OR {can_match_large}"), n_shared
    )
