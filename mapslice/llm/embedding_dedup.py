"""Detect near-duplicate embeddings using learned binary codes.

1. Iterative quantisation (Gong and Lazebnik, 2011) rotates the centred principal components so that their signs form
   balanced codes with minimal quantisation error.
2. Multi-index hashing (Norouzi, Punjani and Fleet, 2012) splits each code into substrings, with a hash table for each.
   Vectors that share a substring, and whose full codes are within a Hamming radius, become candidates. This step
   shuffles only codes.
3. Candidates are compared by exact cosine similarity. A pair is counted only in the first table where it collides.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    expr,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from mapslice.functions.identity import fingerprint
from mapslice.kernels.arrays import (
    build_list_array,
    parent_indices,
    concat_ranges,
    flatten_lists,
)
from mapslice.llm.columns import look_up
from mapslice.llm.linking import (
    LINK_SCHEMA,
    WITHIN,
    assign_tiles,
    build_link_batch,
    map_tiles,
    candidate_pair_mask,
    resolve_components,
)
from mapslice.runtime import stage, stage_lookup, stage_with_metrics

_ROTATION_BITS = 64
_ROTATION_STEPS = 25
_MAX_ROTATIONS = 512
_BUCKET_ROWS = 32
_LEAST_KEY_BITS = 6
_MOST_KEY_BITS = 31
_N_PROBES = 4000
_MAX_CODED_DIMENSIONS = 2048  # Longer vectors are folded to this width for encoding, which roughly preserves angles.


def _to_scaled_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling each row by a power of two to avoid overflow or underflow in norms.

    Shorter vectors are zero-padded to ``width``; longer ones are folded by summing components at index modulo ``width``.
    """
    values, lengths = flatten_lists(vectors)
    values = values.to_numpy().astype(float)
    rows = parent_indices(lengths)
    width = width or lengths.max()
    max_abs = np.zeros(len(lengths))
    np.maximum.at(max_abs, rows, np.abs(values))
    indices = rows * width + concat_ranges(np.zeros_like(lengths), lengths) % width
    return np.bincount(
        indices, np.ldexp(values, -np.frexp(max_abs)[1][rows]), len(lengths) * width
    ).reshape(-1, width)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class Quantiser:
    """Encodes vectors as binary codes, with one substring of ``key_bits`` sign bits per hash table."""

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int
    radius: int = 0

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        n_tables = self.projection.shape[1] // self.key_bits
        signs = (unit_vectors - self.centre) @ self.projection[
            :, : n_tables * self.key_bits
        ] > 0
        return (
            signs.reshape(len(unit_vectors), n_tables, -1)
            @ (1 << np.arange(self.key_bits))
        ).astype(np.int32)

    def encode(self, vectors: pa.Array) -> pa.Array:
        codes = self.codes(_l2_normalise(_to_scaled_matrix(vectors, len(self.centre))))
        return build_list_array(
            pa.array(codes.ravel()), np.full(len(codes), codes.shape[1])
        )


def learn_rotation(
    points: np.ndarray, rotation: np.ndarray, n_steps: int
) -> np.ndarray:
    """Learn a rotation by alternately assigning points to their nearest hypercube vertices and aligning to those."""
    for _ in range(n_steps):
        u, _, vt = np.linalg.svd(
            points.T @ np.where(points @ rotation > 0, 1.0, -1.0), full_matrices=False
        )
        rotation = u @ vt
    return rotation


def fit_quantiser(
    sample: np.ndarray, threshold: float, key_bits: int, recall: float, seed: int = 0
) -> Quantiser:
    """Fit a quantiser on unit vectors, adding rotations until pairs at the threshold reach the target ``recall``."""
    rng = np.random.default_rng(seed)

    def sample_threshold_pairs() -> tuple[np.ndarray, np.ndarray]:
        base, direction = sample[rng.integers(len(sample), size=(2, _N_PROBES))]
        direction = direction + 0.1 * _l2_normalise(rng.normal(size=base.shape))
        orthogonal = _l2_normalise(
            direction - base * np.sum(base * direction, axis=1, keepdims=True)
        )
        return base, _l2_normalise(
            threshold * base + math.sqrt(1 - threshold**2) * orthogonal
        )

    # Keep the centre well inside the unit sphere; centring on a tight cluster would split similar vectors at random.
    mean = sample.mean(axis=0)
    centre = mean / max(1.0, 2 * np.linalg.norm(mean))
    points = np.vstack([sample, sample_threshold_pairs()[1]]) - centre
    components = np.linalg.eigh(points.T @ points)[1][:, -_ROTATION_BITS:]
    points = points @ components
    probes = sample_threshold_pairs()

    quantiser = Quantiser(centre, components[:, :0], key_bits)
    miss_rate = 1.0
    n_steps = _ROTATION_STEPS
    for _ in range(_MAX_ROTATIONS):
        initial_rotation = np.linalg.qr(
            rng.normal(size=(_ROTATION_BITS, points.shape[1]))
        )[0].T
        new_projection = components @ learn_rotation(points, initial_rotation, n_steps)
        quantiser = replace(
            quantiser, projection=np.hstack([quantiser.projection, new_projection])
        )
        differences = quantiser.codes(probes[0]) ^ quantiser.codes(probes[1])
        cumulative_recall = np.logical_or.accumulate(differences == 0, axis=1).mean(
            axis=0
        )
        if cumulative_recall[-1] >= recall:
            n_tables = int(np.argmax(cumulative_recall >= recall)) + 1
            radius = math.ceil(
                np.quantile(
                    np.bitwise_count(differences[:, :n_tables]).sum(axis=1), 0.999
                )
            )
            return replace(
                quantiser,
                projection=quantiser.projection[:, : n_tables * key_bits],
                radius=radius,
            )
        if (
            1 - cumulative_recall[-1] > 0.99 * miss_rate
        ):  # In low dimensions, all restarts converge to one rotation.
            n_steps = 0
        miss_rate = 1 - cumulative_recall[-1]
    raise ValueError(
        f"codes cannot reach a recall of {recall} at a cosine as low as {threshold}"
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.99,
    sample_rows: int = 10_000,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each row of ``(vec_id, embedding, label)``.

    Two rows are linked only if they have the same label and vector length and a double-precision cosine similarity of
    at least ``threshold``. Recall is about ``recall`` for pairs at the threshold and higher for more similar pairs;
    identical vectors are always linked. The codes are fitted on at most ``sample_rows`` distinct vectors, and every row
    is indexed. ``component_id`` is the minimum id in the connected component, and ``kept`` marks rows with that id.

    Rows whose label is null, or whose vector is null, empty, all zeros or contains a null or non-finite value, are
    never linked. Each row counts as a separate vector, so duplicate rows link to each other. ``component_id`` is null
    only if all ids in the component are null. Empty input produces empty output, and other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    id_nulls_last = struct(col("vec_id").isNull().alias("unnamed"), "vec_id")
    key = when(_is_valid_embedding(), fingerprint(["label", "embedding"]))
    keyed_df = embeddings.select("vec_id", "embedding", "label", key.alias("key"))
    nodes, metrics = stage_with_metrics(
        keyed_df.where("key IS NOT NULL")
        .groupBy("key", xxhash64("label", size("embedding")).alias("scope"))
        .agg(
            F.min(id_nulls_last).alias("first"),
            count("*").alias("weight"),
            first("embedding").alias("embedding"),
        )
        .withColumn("id", monotonically_increasing_id()),
        "vectors",
        n_nodes=count("*"),
    )
    if metrics["n_nodes"]:
        links = _find_links(
            nodes,
            _fit_on_sample(nodes, metrics["n_nodes"], sample_rows, threshold, recall),
            threshold,
        )
    else:
        links = nodes.selectExpr("id AS a", "id AS b", "weight AS n_links")
    return (
        look_up(keyed_df, col("key"), resolve_components(nodes, links), "class")
        .selectExpr(
            "vec_id",
            "nvl(class.n_links, 0) AS n_links",
            "nvl(class.first.vec_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _is_valid_embedding() -> Column:
    all_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False))
    )
    return col("label").isNotNull() & all_finite & exists("embedding", lambda x: x != 0)


def _fit_on_sample(
    nodes: DataFrame, n_nodes: int, sample_rows: int, threshold: float, recall: float
) -> Quantiser:
    """Fit a quantiser on a deterministic sample of the nodes.

    The substring length grows with the largest label group to keep buckets small; additional tables maintain recall.
    """
    max_scope_rows = nodes.groupBy("scope").count().agg(F.max("count")).first()[0]
    key_bits = min(
        max((max_scope_rows // _BUCKET_ROWS).bit_length(), _LEAST_KEY_BITS),
        _MOST_KEY_BITS,
    )
    sample_key = pmod("key.high", lit(n_nodes))
    sample = (
        nodes.where(sample_key < 2 * sample_rows)
        .orderBy(sample_key, "key")
        .limit(sample_rows)
        .select("embedding")
    )
    vectors = sample.toArrow()["embedding"].combine_chunks()
    width = min(
        int(np.quantile(vectors.value_lengths(), 0.5, method="higher")),
        _MAX_CODED_DIMENSIONS,
    )
    return fit_quantiser(
        _l2_normalise(_to_scaled_matrix(vectors, width)), threshold, key_bits, recall
    )


def _find_links(nodes: DataFrame, quantiser: Quantiser, threshold: float) -> DataFrame:
    def encode(vectors: pa.Array) -> pa.Array:
        return quantiser.encode(vectors)

    def filter_candidates(
        batch: pa.RecordBatch, tiles: list[slice]
    ) -> Iterator[pa.RecordBatch]:
        has_neighbour = np.zeros(len(batch), bool)
        for tile, mask in _hamming_neighbours(batch, tiles, quantiser.radius):
            has_neighbour[tile] = mask.any(axis=1)
        yield batch.filter(has_neighbour)

    def verify_candidates(
        batch: pa.RecordBatch, tiles: list[slice]
    ) -> Iterator[pa.RecordBatch]:
        def is_similar(tile: slice) -> np.ndarray:
            vectors = _to_scaled_matrix(batch["embedding"][tile])
            norms = np.linalg.norm(vectors, axis=1)
            return vectors @ vectors.T / np.outer(norms, norms) >= threshold

        neighbours = _hamming_neighbours(batch, tiles, quantiser.radius)
        yield build_link_batch(
            batch, ((tile, mask & is_similar(tile)) for tile, mask in neighbours)
        )

    codes_df = stage(
        nodes.select(
            "id", "scope", arrow_udf(encode, "array<int>")("embedding").alias("code")
        ),
        "codes",
    )
    bucketed_df = codes_df.selectExpr(
        "*", "posexplode(code) AS (table, substring)"
    ).selectExpr(
        "id",
        "code",
        "table",
        "xxhash64(scope, table, substring) AS group",
        f"{WITHIN} AS side",
    )
    tiled_df = assign_tiles(bucketed_df, lit(1))
    candidates_df = map_tiles(tiled_df, filter_candidates, tiled_df.schema)
    candidates_df = stage_lookup(candidates_df, "shortlist", 4 * size("code"))
    candidate_vectors_df = nodes.select("id", "weight", "embedding").join(
        candidates_df, "id"
    )
    return stage(
        map_tiles(candidate_vectors_df, verify_candidates, LINK_SCHEMA), "links"
    )


def _hamming_neighbours(
    batch: pa.RecordBatch, tiles: list[slice], radius: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each tile with a mask of the pairs within the Hamming radius that do not collide in an earlier table."""
    codes = batch["code"].flatten().to_numpy().reshape(len(batch), -1).T.copy()
    tables = batch["table"].to_numpy()
    sides = batch["side"].to_numpy()
    for tile in (tile for tile in tiles if tile.stop - tile.start > 1):
        mask = candidate_pair_mask(sides[tile])
        distances = np.zeros(mask.shape, np.uint16)
        for table, substrings in enumerate(codes[:, tile]):
            substring_distances = np.bitwise_count(substrings[:, None] ^ substrings)
            distances += substring_distances
            if table < tables[tile.start]:
                mask &= substring_distances > 0
        yield tile, mask & (distances <= radius)
