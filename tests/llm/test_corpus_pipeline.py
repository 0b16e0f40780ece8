"""Tests that each pipeline stage applies its transformation and passes its output to the next stage."""

import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from mapslice.llm.queries import ENCODING_TOKENIZER
from mapslice.llm.vocabulary import tokenizer_path
from mapslice.runtime import stage, tune
from tests.llm.corpora import (
    assert_own_columns_kept,
    edge_case_rows,
    documents,
    replace_random_words,
    random_text,
    with_clashing_columns,
)


@pytest.fixture
def spark(spark):
    """Return an isolated session, since the stages change its batch size settings."""
    return tune(spark.newSession())


def test_stages_run_in_sequence_on_edge_case_rows(spark, data_dir):
    # The insults and the password are synthetic test data.
    toxic = (
        200,
        f"{random_text(30, 40)} you stupid worthless idiot, pathetic moron {random_text(31, 40)}",
        "a",
    )
    secret_row = (201, f"{random_text(32, 40)} password=not-a-real-one!", "b")
    original = (202, random_text(33, 200), "b")
    duplicates = [
        (203, original[1], "a"),
        (204, replace_random_words(original[1], 0, 2), None),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*edge_case_rows(), toxic, secret_row, original, *duplicates])
    )

    stage_outputs = []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        result_df = stage(transform(spark, docs_df, data_dir), "stage")
        assert result_df.dtypes == docs_df.dtypes
        assert_own_columns_kept(docs_df := result_df, [])
        assert docs_df.where("n_chars != length(text)").isEmpty()
        stage_outputs.append(
            Counter(map(tuple, docs_df.select("doc_id", "text", "source").collect()))
        )
    filtered, deduplicated, redacted, mixed = stage_outputs
    assert filtered == Counter([*edge_case_rows(), secret_row, original, *duplicates])
    assert deduplicated == Counter({*edge_case_rows(), secret_row, original})
    secret_pattern = re.compile("password=not-a-real-one|[0-9a-f]{16,}")
    assert redacted == Counter(
        (n, text and secret_pattern.sub("[SECRET]", text), source)
        for n, text, source in deduplicated
    )
    assert mixed.keys() <= redacted.keys() and max(mixed.values()) == 3

    tokenizer = Tokenizer.from_file(tokenizer_path(ENCODING_TOKENIZER))
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    expected = Counter(
        (n, *tokenizer.encode(text or "", add_special_tokens=False).ids)
        for n, text, _ in mixed.elements()
    )
    assert Counter((row.doc_id, *row.token_ids) for row in encoded) == expected


def test_empty_corpus_returns_no_rows_and_preserves_session_config(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.range(0).selectExpr("id AS doc_id", "0 AS toxic").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    original_conf = spark.conf.getAll
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert spark.conf.getAll == original_conf
