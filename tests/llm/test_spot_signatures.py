"""Test SpotSigs fingerprints against unhashed signature sets, and clustering against an all-pairs comparison."""

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from mapslice.llm.spot_signatures import (
    SpotSignatureExtractor,
    fingerprint,
    pruned_jaccard,
    cluster_similar_documents,
)
from tests.compare import assert_same_rows
from tests.llm.brute_force import min_component_ids, jaccard_adjacency
from tests.llm.corpora import (
    assert_own_columns_kept,
    edge_case_rows,
    documents,
    replace_random_words,
    random_text,
    with_clashing_columns,
)


def expected_signatures(
    text: str | None, extractor: SpotSignatureExtractor = SpotSignatureExtractor()
) -> set:
    words = [word.lower() for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", text or "")]
    window_size, next_words, windows = (
        extractor.distance * extractor.chain_length,
        [],
        [],
    )
    for word in reversed(words):
        windows.append((word, next_words))
        next_words = (
            next_words
            if word in extractor.anchors + extractor.skipped
            else [word, *next_words][:window_size]
        )
    windows.reverse()
    anchor_indices = [
        i
        for i, (word, next_words) in enumerate(windows)
        if word in extractor.anchors and next_words
    ]
    is_sparse = len(anchor_indices) < max(
        extractor.min_chains, len(words) / extractor.words_per_chain
    )
    selected = [windows[i] for i in anchor_indices]
    for start, end in zip([0, *anchor_indices], [*anchor_indices, len(words)]):
        if is_sparse or end - start > min(extractor.max_stretch, len(words) / 2):
            selected += windows[start:end]
    signatures = {
        (word, *next_words[extractor.distance - 1 :: extractor.distance])
        for word, next_words in selected
    }
    return signatures or set(filter(None, [text]))


@pytest.mark.parametrize(
    "spots",
    [SpotSignatureExtractor(), SpotSignatureExtractor(chain_length=3, distance=2)],
)
def test_similarity_matches_reference_on_edge_cases(spark, spots):
    other_text = random_text(1, 40)
    rows = [
        *edge_case_rows(),
        (60, replace_random_words(other_text, 0, 5)),
        (61, "of the"),
        (62, "?!"),
    ]
    docs = with_clashing_columns(documents(spark, rows)).withColumn(
        "other", lit(other_text)
    )
    result = fingerprint(docs, ("other",), spots=spots)
    row_sigs = [expected_signatures(row[1], spots) for row in rows]
    other_sigs = expected_signatures(other_text, spots)
    expected = [
        (row[0], 16 * len(sigs), len(sigs & other_sigs) / len(sigs | other_sigs))
        for row, sigs in zip(rows, row_sigs)
    ]
    assert_same_rows(
        result.select("doc_id", F.length("fingerprint"), "near_other"), expected
    )
    assert result.where("fingerprint = other_fingerprint").count() == 2
    assert_own_columns_kept(result, ["fingerprint"])


def test_fingerprint_ignores_page_boilerplate(spark):
    article = "The river was high after a week of rain, and the old bridge stayed shut."
    docs = documents(
        spark,
        enumerate(
            [article, f"Home | News | Login\n{article.upper()}\nImprint | Contact"]
        ),
    )
    assert len({row.fingerprint for row in fingerprint(docs).collect()}) == 1


@pytest.mark.parametrize(("n_words", "n_lines"), [(10, 1), (30, 3), (50, 3), (120, 10)])
def test_shared_footer_does_not_dominate_text_without_anchors(spark, n_words, n_lines):
    footer = "The content may not get copied. " * n_lines
    texts = [
        " ".join([*(f"{stem}{n}" for n in range(n_words)), footer])
        for stem in ("sana", "slovo")
    ]
    docs = documents(spark, [(0, texts[0])]).withColumn("other", lit(texts[1]))
    assert fingerprint(docs, ("other",)).first().near_other < 0.4


def test_jaccard_only_prunes_scores_below_threshold():
    four_hashes = np.arange(4)
    five_hashes = np.arange(5)
    empty = np.arange(0)
    assert [
        pruned_jaccard(four_hashes, five_hashes, threshold)
        for threshold in (0, 0.8, 0.81)
    ] == [0.8, 0.8, 0]
    assert [
        pruned_jaccard(four_hashes, four_hashes + 2, threshold)
        for threshold in (0, 0.5)
    ] == [1 / 3, 0]
    assert (pruned_jaccard(empty, empty), pruned_jaccard(four_hashes, empty)) == (1, 0)


def test_clusters_span_length_partitions(spark):
    prefixes = [
        " ".join(random_text(20, 450).split()[:length]) for length in range(5, 450, 23)
    ]
    near_duplicates = [
        replace_random_words(random_text(21, 200), seed, seed) for seed in range(25)
    ]
    rows = [*edge_case_rows(), *enumerate(prefixes + near_duplicates, 100)]
    ids = [row[0] for row in rows]
    signature_sets = [expected_signatures(row[1]) for row in rows]
    expected = zip(
        ids,
        map(len, signature_sets),
        min_component_ids(ids, jaccard_adjacency(signature_sets, 0.8)),
    )
    assert_same_rows(
        cluster_similar_documents(with_clashing_columns(documents(spark, rows))),
        expected,
    )


def test_empty_input(spark):
    assert fingerprint(documents(spark, [])).collect() == []
