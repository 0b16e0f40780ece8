"""Tests that per-source targets match exact water-filling and that the sampled copy counts meet them."""

from collections import Counter
from fractions import Fraction

import pytest

from mapslice.llm import queries
from mapslice.llm.mixing import plan_mix, explode_epochs
from mapslice.runtime import literal_table
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_own_columns_kept,
    assert_runs_no_python,
    edge_case_rows,
    documents,
    with_clashing_columns,
)


def water_fill(sizes: dict, weights: dict, budget: int, max_epochs: int) -> dict:
    targets = {source: 0 for source in sizes if not weights.get(source)}
    while unassigned := sizes.keys() - targets.keys():
        level = Fraction(
            budget - sum(targets.values()),
            sum(weights[source] for source in unassigned),
        )
        capped = {
            s: max_epochs * sizes[s]
            for s in unassigned
            if level * weights[s] > max_epochs * sizes[s]
        }
        targets |= capped or {source: level * weights[source] for source in unassigned}
    return targets


def assert_meets_targets(
    rows: list, weights: dict, budget_share: int = 1, max_epochs: int = 3
) -> None:
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        sizes[row.source] += row["size"]
        sampled_sizes[row.source] += row["size"] * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row["size"])
    targets = water_fill(sizes, weights, budget_share * sizes.total(), max_epochs)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]))
        assert row.copies <= max_epochs
        assert row.copies - targets[row.source] // max(1, sizes[row.source]) in (0, 1)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2 + 1e-6
        for source in sizes
    )


def weight_table(spark, weights: dict):
    return literal_table(spark, weights.items(), "source string, weight int")


def test_sample_corpus_meets_targets(spark, data_dir, sample_texts):
    mixed_df = queries.mix_sources(spark, data_dir)
    rows = mixed_df.collect()
    sources = sorted({row.source for row in rows})
    assert_meets_targets(
        rows, {source: index % 3 + 1 for index, source in enumerate(sources)}
    )
    assert {row.doc_id: row["size"] for row in rows} == {
        n: len(t.encode().split()) for n, t in sample_texts.items()
    }
    assert all(row.taken == row["size"] * row.copies for row in rows)
    assert_runs_no_python(mixed_df)


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    counts = {"tiny": 2, "small": 40, "large": 300, "huge": 400, "unweighted": 20}
    rows = [
        (1000 * n + k, "w " * (1 + k % 9), source)
        for source, n in counts.items()
        for k in range(n)
    ]
    weights = {"tiny": 10, "small": 2, "large": 1, "huge": 2, "absent": 5}
    docs_df = documents(spark, rows)
    weights_df = weight_table(spark, weights)
    plan_df = plan_mix(docs_df, weights_df)
    plan_rows = plan_df.collect()
    assert_meets_targets(plan_rows, weights)
    assert {row.copies for row in plan_rows if row.source in ("tiny", "small")} == {3}
    assert_same_rows(plan_mix(docs_df.repartition(5), weights_df), plan_rows)
    assert sorted(plan_mix(docs_df, weights_df, seed=1).collect()) != sorted(plan_rows)
    expected_epochs = [
        (row.doc_id, epoch) for row in plan_rows for epoch in range(1, row.copies + 1)
    ]
    assert_same_rows(explode_epochs(plan_df).select("doc_id", "epoch"), expected_epochs)


def test_oversized_budget_caps_every_source_at_max_epochs(spark):
    docs_df = documents(spark, [(1, "a b", "x"), (2, "c", "y")])
    plan_df = plan_mix(
        docs_df, weight_table(spark, {"x": 1, "y": 1}), budget_share=10, max_epochs=2
    )
    assert_same_rows(
        plan_df.select("doc_id", "target", "copies"), [(1, 4.0, 2), (2, 2.0, 2)]
    )


def test_handles_edge_case_rows_and_all_duplicate_source(spark):
    rows = [
        *edge_case_rows(),
        *[(9, "w " * 100, "repeated")] * 300,
        (99, None, "wordless"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    weights_df = queries.cyclic_weights(docs_df)
    assert dict(weights_df.collect()) == {
        "a": 1,
        "b": 2,
        "repeated": 3,
        "wordless": 1,
        None: 2,
    }
    plan_df = plan_mix(docs_df, weights_df)
    plan_rows = plan_df.collect()
    assert Counter((row.doc_id, row.text, row.source) for row in plan_rows) == Counter(
        rows
    )
    assert_meets_targets(plan_rows, dict(weights_df.collect()))
    assert_own_columns_kept(plan_df, ["size", "source_size", "target", "copies"])


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert plan_mix(empty_df, queries.cyclic_weights(empty_df)).collect() == []
