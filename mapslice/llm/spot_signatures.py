"""Document fingerprints based on spot signatures (Theobald, Siddharth and Paepcke, "SpotSigs", 2008).

Articles and auxiliary verbs are frequent in prose and rare in menus, lists and advertisements. A signature is such an
*anchor* plus the chain of content words that follows it, so a fingerprint (the set of a text's signatures) captures
the prose and ignores short surrounding boilerplate. Where anchors are too sparse to represent a text or a long segment
of it, every word there is treated as an anchor.
"""

import binascii
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from mapslice.kernels.arrays import (
    build_list_array,
    offsets,
    parent_indices,
    split,
    build_struct_array,
    flatten_lists,
)
from mapslice.llm.batches import make_text_udf, to_utf8_buffer
from mapslice.llm.columns import expand_struct
from mapslice.llm.set_join import (
    Postings,
    SetJoinSpec,
    element_postings,
    exact_threshold,
    cluster_by_similarity,
)
from mapslice.llm.words import (
    to_sorted_sets,
    hash_sequences,
    hash_strings,
    take_padded_hashes,
    tokenize_alphanumeric,
)
from mapslice.runtime import stage

# Articles and forms of "to be" and "to have" in English, German, French and Spanish.
ANCHORS = """
    a an the is are was were be been has have had
    der die das den dem des ein eine ist sind war hat
    le la les un une du est sont était ont
    el los las una es son está fue
""".split()

# Prepositions, conjunctions and pronouns in the same languages. Chains skip these as well as anchors.
FUNCTION_WORDS = """
    of to in for on with as by at from and or but not that this it he she they we you
    von zu mit auf für im als und oder nicht sich er sie
    de à en pour par dans sur avec au et ou que qui ne pas il elle
    del al por con para y o no se su lo
""".split()


@dataclass(frozen=True)
class SpotSignatureExtractor:
    """Extracts spot signatures: each anchor followed by ``chain_length`` content words spaced ``distance`` apart.

    Anchors are too sparse in a text if they start fewer than ``min_chains`` chains, or fewer than one per
    ``words_per_chain`` words. They are also too sparse in a segment between consecutive chain starts that contains more
    than ``max_stretch`` words, or more than half of the text's words.
    """

    anchors: tuple[str, ...] = tuple(ANCHORS)
    skipped: tuple[str, ...] = tuple(FUNCTION_WORDS)
    chain_length: int = 2
    distance: int = 1
    min_chains: int = 3
    words_per_chain: int = 20
    max_stretch: int = 50

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return the sorted, distinct signatures of each text.

        Where anchors are too sparse, every word starts a chain. A non-empty text without words is hashed into a single
        signature, and an empty text has none.
        """
        words = tokenize_alphanumeric(texts)
        hashes = words.hashes()
        text_ids = parent_indices(words.per_text)

        def is_in(word_list: tuple[str, ...]) -> np.ndarray:
            return pc.is_in(words.distinct, pa.array(word_list, pa.string())).to_numpy(
                zero_copy_only=False
            )[words.picks]

        is_content = ~is_in(self.anchors + self.skipped)
        content_offsets = offsets(is_content)
        next_content = content_offsets[1:]
        text_ends = content_offsets[offsets(words.per_text)[1:]]
        starts_chain = is_in(self.anchors) & (
            next_content < np.repeat(text_ends, words.per_text)
        )
        n_chains = np.bincount(text_ids[starts_chain], minlength=len(texts))
        is_sparse = (n_chains < self.min_chains) | (
            n_chains * self.words_per_chain < words.per_text
        )
        segment_ids = np.cumsum(starts_chain) + text_ids
        is_long = (
            np.bincount(segment_ids)[segment_ids]
            > np.minimum(self.max_stretch, words.per_text // 2)[text_ids]
        )
        chain_starts = np.flatnonzero(starts_chain | is_sparse[text_ids] | is_long)

        content_hashes = hashes[is_content]
        ends = text_ends[text_ids[chain_starts]]
        steps = range(
            self.distance - 1, self.distance * self.chain_length, self.distance
        )
        signatures = hash_sequences(
            [
                hashes[chain_starts],
                *(
                    take_padded_hashes(
                        content_hashes, next_content[chain_starts] + n, ends
                    )
                    for n in steps
                ),
            ]
        )
        counts = np.bincount(text_ids[chain_starts], minlength=len(texts))
        has_no_words = (counts == 0) & (pc.binary_length(texts).to_numpy() > 0)
        signatures = np.insert(
            signatures,
            offsets(counts)[:-1][has_no_words],
            hash_strings(texts.filter(has_no_words)),
        )
        return to_sorted_sets(signatures, counts + has_no_words)


def pruned_jaccard(
    left: np.ndarray, right: np.ndarray, min_similarity: float = 0.0
) -> float:
    """Return the Jaccard similarity of two sorted sets, 1 if both are empty, or 0 if it is below ``min_similarity``.

    The intersection is skipped if the set sizes alone rule out reaching ``min_similarity``.
    """
    smaller, larger = sorted((left, right), key=len)
    if not len(smaller) or len(smaller) / len(larger) < min_similarity:
        return float(not len(larger))
    overlap = np.count_nonzero(
        larger.take(larger.searchsorted(smaller), mode="clip") == smaller
    )
    similarity = overlap / (len(smaller) + len(larger) - overlap)
    return similarity if similarity >= min_similarity else 0.0


def _to_numpy_sets(sets: pa.Array) -> list[np.ndarray]:
    values, sizes = flatten_lists(sets)
    return split(values.to_numpy(), sizes)


def _as_hex(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [signatures.astype(">i8").tobytes().hex() for signatures in sets], pa.string()
    )


def _from_hex(fingerprints: pa.Array) -> pa.Array:
    digits, bounds = to_utf8_buffer(fingerprints)
    signatures = np.frombuffer(binascii.unhexlify(digits.tobytes()), ">i8")
    return build_list_array(
        pa.array(signatures.astype(np.int64)), np.diff(bounds) // 16
    )


def fingerprint(
    docs: DataFrame,
    version_cols: tuple[str, ...] = (),
    min_similarity: float = 0.0,
    spots: SpotSignatureExtractor = SpotSignatureExtractor(),
) -> DataFrame:
    """Add the ``fingerprint`` of ``text``, 16 hex digits per signature, without a shuffle.

    For each additional text column ``x`` in ``version_cols``, add ``x_fingerprint`` and ``near_x``, the
    :func:`pruned_jaccard` of the two fingerprints. Null is treated as empty text, which has an empty fingerprint. Rows
    are processed independently of their ids, so identical texts get identical fingerprints, duplicate rows are
    preserved and empty input gives empty output. Existing columns with the output names are overwritten. Fingerprints
    of very long texts are not truncated.
    """

    def fingerprint_batch(*columns: pa.Array) -> pa.Array:
        texts = pa.concat_arrays(columns).dictionary_encode()
        sets = _to_numpy_sets(spots.signatures(texts.dictionary))
        base_sets, *sets_by_version = (
            [sets[n] for n in indices]
            for indices in texts.indices.to_numpy().reshape(len(columns), -1)
        )
        result = {"fingerprint": _as_hex(base_sets)}
        for name, version_sets in zip(version_cols, sets_by_version):
            result[f"{name}_fingerprint"] = _as_hex(version_sets)
            result[f"near_{name}"] = pa.array(
                [
                    pruned_jaccard(a, b, min_similarity)
                    for a, b in zip(base_sets, version_sets)
                ],
                pa.float64(),
            )
        return build_struct_array(**result)

    fields = ", ".join(
        [
            "fingerprint string",
            *(f"`{x}_fingerprint` string, `near_{x}` double" for x in version_cols),
        ]
    )
    return expand_struct(
        docs,
        make_text_udf(fingerprint_batch, f"struct<{fields}>")("text", *version_cols),
    )


def cluster_similar_documents(
    docs: DataFrame,
    threshold: float = 0.8,
    spots: SpotSignatureExtractor = SpotSignatureExtractor(),
) -> DataFrame:
    """Cluster documents by fingerprint similarity, returning ``(doc_id, n_signatures, class_id)`` for each row.

    ``class_id`` is the minimum id reachable through pairs with a similarity of at least ``threshold``. Fingerprints are
    partitioned by length so that matches occur only in the same or adjacent partitions, and each is indexed only by its
    rarest signatures. The result is exact. Empty texts are never linked, each row is a separate document, and
    ``class_id`` is null only if all ids in the cluster are null. Empty input gives empty output, and other columns are
    not read.
    """
    min_similarity = exact_threshold(threshold)
    fingerprints = stage(
        fingerprint(docs, spots=spots).selectExpr("doc_id", "fingerprint AS text"),
        "fingerprints",
    )
    clusters = cluster_by_similarity(
        fingerprints,
        SetJoinSpec(
            min_similarity,
            _from_hex,
            lambda nodes: _length_partitioned_postings(nodes, min_similarity),
        ),
    )
    return clusters.selectExpr(
        "row.doc_id", "size AS n_signatures", "first.doc_id AS class_id"
    )


def _length_partitioned_postings(nodes: DataFrame, threshold: Fraction) -> Postings:
    """Index each signature in its set's length partition, and in the next partition if that could contain a match."""
    numerator, denominator = threshold.as_integer_ratio()
    log_width = math.log(max(2.0, 1.01 / threshold))
    max_match_size = f"room * {numerator + denominator} DIV {numerator} - size"
    first_partition, last_partition = (
        f"floor(ln({length}) / {log_width})"
        for length in ("size", f"greatest(size, {max_match_size})")
    )
    rows, n_shared = element_postings(nodes, threshold)
    rows = rows.selectExpr(
        "*",
        f"explode(sequence({first_partition}, {last_partition})) AS length_partition",
    )
    return Postings(
        rows.withColumn("key", xxhash64("length_partition", "key")), n_shared
    )
