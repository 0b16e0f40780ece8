"""Test maximal-scoring segments against brute force, and the toxicity model on unseen documents."""

import random
import zlib
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from mapslice.llm import queries
from mapslice.llm.tables import read_labels
from mapslice.llm.toxicity import (
    drop_toxic,
    find_maximal_segments,
    score_toxicity,
    train,
)
from mapslice.runtime import literal_table
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_own_columns_kept,
    edge_case_rows,
    documents,
    replace_random_words,
    random_text,
    with_clashing_columns,
)

# Insults made up for the test.
INSULTS = ["blorf", "snark", "grizzle", "wumpus"]


@given(st.lists(st.integers(-5, 5).filter(bool), max_size=14))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = [0, *accumulate(scores)]
    ranges = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    candidates = [
        (a, b)
        for a, b in ranges
        if all(
            prefix_sums[a] < prefix_sums[k] < prefix_sums[b] for k in range(a + 1, b)
        )
    ]
    candidates = [(a, b) for a, b in candidates if prefix_sums[a] < prefix_sums[b]]
    expected = [
        (a, b)
        for a, b in candidates
        if not any(c <= a and b <= d and (c, d) != (a, b) for c, d in candidates)
    ]
    hits = [i for i, score in enumerate(scores) if score > 0]
    actual = find_maximal_segments(
        [prefix_sums[k] for k in hits], [prefix_sums[k + 1] for k in hits]
    )
    assert [(hits[a], hits[b] + 1, s) for a, b, s in actual] == [
        (a, b, prefix_sums[b] - prefix_sums[a]) for a, b in expected
    ]


def toxic_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = random_text(seed, n_words).split()
    for i in rng.sample(range(n_words), 3):
        words[i] = rng.choice(INSULTS)
    return " ".join(words)


def label_table(spark, labels):
    return literal_table(spark, labels, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, toxic_text(n, 80) if n % 5 == 0 else random_text(n, 80))
        for n in range(1000, 1600)
    ]
    near_duplicates = [
        (5 * n, replace_random_words(toxic_text(1, 200) + " harmless", n, 1))
        for n in range(400, 700)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows + near_duplicates]
    edge_case_labels = [
        (None, 1),
        (0, 0),
        (1, None),
        (40, 0),
        (50, 0),
        (50, 0),
        (1000, 0),
        (4, 7),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, *near_duplicates, *edge_case_rows()])
    )
    return train(docs, label_table(spark, labels + edge_case_labels), max_rows=800)


def test_finds_every_toxic_passage_in_long_text(spark, model):
    passages = ["Blorf, you wumpus-snark", "grizzled blorf"]
    text = f"🙂 {random_text(1, 20_000)} {passages[0]}! {random_text(2, 20_000)} {passages[1]} {random_text(3, 500)}"
    scored = score_toxicity(documents(spark, [(1, text)]), model).first()
    assert [
        text[passage.start : passage.end] for passage in scored.passages
    ] == passages
    assert scored.score > 0.5


def test_keeps_edge_case_rows_and_drops_toxic_rows(spark, model):
    clean_rows = [*edge_case_rows(), (70, "harmless " * 5, "a")]
    docs = with_clashing_columns(
        documents(
            spark, [*clean_rows, *[(None, toxic_text(n, 50), "a") for n in (7, 7, 8)]]
        )
    )
    scored = score_toxicity(docs, model)
    assert all(0 <= row.score <= 1 for row in scored.collect())
    assert_own_columns_kept(scored, ["score"])
    assert_same_rows(
        drop_toxic(docs, model).select("doc_id", "text", "source"), clean_rows
    )
    assert drop_toxic(docs, model).columns == docs.columns


def test_training_only_drops_near_duplicates_with_same_label(spark):
    toxic = [f"{random_text(0, 100)} {random_text(n, 60)} blorf" for n in range(1, 31)]
    duplicates = [toxic[0], *(f"{toxic[1]} extra{n}" for n in range(5))]
    clean = [toxic[2], *(random_text(n, 160) for n in range(100, 200))]
    labels = [1] * len(toxic + duplicates) + [0] * len(clean)
    lexicon = train(
        documents(spark, enumerate(toxic + duplicates + clean)),
        label_table(spark, enumerate(labels)),
    ).lexicon
    feature_index = lexicon.features.to_pylist().index("blorf")
    assert (lexicon.n_toxic[feature_index], lexicon.n_clean[feature_index]) == (30, 1)


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    empty_model = train(documents(spark, []), label_table(spark, []))
    assert score_toxicity(documents(spark, []), empty_model).collect() == []
    assert (
        score_toxicity(documents(spark, [(1, toxic_text(1, 20))]), empty_model)
        .first()
        .score
        < 0.5
    )


def test_held_out_precision_and_recall(spark, data_dir):
    larger_data_dir = data_dir.replace("sf0.01", "sf0.1")
    rows = (
        queries.score_toxicity(spark, larger_data_dir)
        .join(read_labels(spark, larger_data_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    outcomes = [(row.predicted, row.toxic) for row in rows if row.held_out]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((0, 1))) >= 0.9
    assert true_positives / (true_positives + outcomes.count((1, 0))) >= 0.9
