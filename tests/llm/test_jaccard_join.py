"""Tests that the Jaccard join matches an all-pairs comparison regardless of size boundary and block size."""

import random
from fractions import Fraction

import pytest

from mapslice.llm import queries, set_join, sql
from mapslice.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    jaccard_components,
)
from mapslice.llm.linking import BLOCK_ROWS_CONF_KEY
from mapslice.runtime import BROADCAST_SETTING, literal_table
from tests.compare import assert_same_rows
from tests.llm.brute_force import min_component_ids, shingles, jaccard_adjacency
from tests.llm.corpora import (
    assert_own_columns_kept,
    edge_case_rows,
    documents,
    replace_random_words,
    random_text,
    run_sql,
    with_clashing_columns,
)


def near_duplicate_rows() -> list[tuple]:
    """Build near-duplicates on both sides of the threshold, a long chain, nested prefixes and short boilerplate."""
    rng = random.Random(0)
    chain_words = random_text(10, 500).split()
    base = random_text(11, 120)
    texts = [replace_random_words(base, seed, seed % 6) for seed in range(150)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 7)]
    texts += [" ".join(random_text(12, 60).split()[:length]) for length in range(1, 60)]
    texts += [" ".join(rng.choices("xy", k=rng.randrange(1, 30))) for _ in range(250)]
    texts += [base.upper(), base.replace(" ", " \n\t"), "É", "é", "a b", "a b"]
    rng.shuffle(texts)
    return [
        *edge_case_rows(),
        *enumerate(texts, 100),
        (None, base),
        (39, replace_random_words(random_text(0, 60_000), 0, 500)),
    ]


def expected_rows(rows: list[tuple], threshold: float, n_words: int) -> list[tuple]:
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1], n_words) for row in rows]
    adjacency = jaccard_adjacency(shingle_sets, threshold)
    return list(
        zip(
            ids,
            map(len, shingle_sets),
            min_component_ids(ids, adjacency),
            adjacency.sum(axis=1).tolist(),
        )
    )


@pytest.mark.parametrize(
    "threshold, n_words, boundary",
    [(0.8, 5, None), (0.8, 5, 1), (0.8, 5, 116), (0.5, 3, 6)],
)
def test_every_link_is_counted_once(spark, settings, threshold, n_words, boundary):
    settings({BLOCK_ROWS_CONF_KEY: "40", set_join.SKETCH_BITS_CONF_KEY: "14"})
    rows = near_duplicate_rows()
    result_df = jaccard_components(
        documents(spark, rows), threshold, n_words, count_links=True, boundary=boundary
    )
    assert_same_rows(result_df, expected_rows(rows, threshold, n_words))


def test_resolving_dense_clusters_first_preserves_components_without_broadcast(
    spark, settings
):
    settings({BLOCK_ROWS_CONF_KEY: "20", BROADCAST_SETTING: "0"})
    rows = near_duplicate_rows()
    result_df = jaccard_components(with_clashing_columns(documents(spark, rows)))
    assert_same_rows(result_df, [row[:3] for row in expected_rows(rows, 0.8, 5)])


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(
    spark, settings, monkeypatch
):
    settings({BLOCK_ROWS_CONF_KEY: "50"})
    input_counts, map_tiles = [], set_join.map_tiles
    monkeypatch.setattr(
        set_join,
        "map_tiles",
        lambda *args: input_counts.append(args[0].count()) or map_tiles(*args),
    )
    base = random_text(5, 200)
    result_df = jaccard_components(
        documents(
            spark, [(n, replace_random_words(base, n, 1 + n % 3)) for n in range(3000)]
        )
    )
    assert {row.component_id for row in result_df.collect()} == {0}
    assert sum(input_counts) < 2 * 3000


def test_size_boundary_depends_on_posting_list_cost(spark):
    def choose_boundary(max_costly_size: int) -> int:
        sizes = [
            (size, 100_000 if size <= max_costly_size else 0) for size in range(1, 200)
        ]
        return choose_size_boundary(
            literal_table(spark, sizes, "size bigint, crowding bigint"), Fraction(4, 5)
        )

    assert (choose_boundary(0), choose_boundary(40)) == (10, 41)


def test_deduplication_keeps_one_row_per_component(spark):
    text = random_text(7, 100)
    expected = [
        (3, text),
        (8, None),
        (8, None),
        (9, " "),
        (5, random_text(8, 50)),
        (None, random_text(9, 50)),
    ]
    duplicates = [
        (3, text),
        (3, text),
        (5, replace_random_words(text, 0, 1)),
        (None, text),
        (None, random_text(9, 50)),
    ]
    result_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, duplicates + expected))
    )
    assert_same_rows(result_df.select("doc_id", "text"), expected)
    assert_own_columns_kept(result_df, [])


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    expected = run_sql(sql.load_statement("ngram_jaccard_join"), data_dir)
    assert_same_rows(queries.ngram_jaccard_join(spark, data_dir), expected)
