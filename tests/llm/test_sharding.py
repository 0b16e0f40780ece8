"""Tests that shards match standard extendible hashing and respect the size limit even with duplicate keys."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lpad, octet_length, xxhash64

from mapslice.llm import queries
from mapslice.llm.sharding import assign_shards, build_directory, write_shards
from mapslice.llm.tables import read_documents
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_own_columns_kept,
    assert_runs_no_python,
    edge_case_rows,
    documents,
    with_clashing_columns,
)


def expected_shards(
    rows: list[tuple[int, str, int]], max_bytes: int, prefix: str = ""
) -> list[tuple[int, str]]:
    """Compute each document's shard from ``(doc_id, hash bits, size in bytes)`` tuples."""
    if sum(size for _, _, size in rows) <= max_bytes:
        return [(doc_id, f"b{prefix}") for doc_id, _, _ in rows]
    buckets = (
        (prefix + bit, [row for row in rows if row[1].startswith(prefix + bit)])
        for bit in "01"
    )
    return [
        entry
        for child_prefix, bucket in buckets
        for entry in expected_shards(bucket, max_bytes, child_prefix)
    ]


def shard_documents(docs_df, max_bytes):
    return assign_shards(docs_df, build_directory(docs_df, max_bytes))


@pytest.mark.parametrize("limit", [34_000, 300_000])
def test_only_oversized_buckets_split(spark, data_dir, limit):
    docs_df = read_documents(spark, data_dir)
    hashed = docs_df.select(
        "doc_id", lpad(F.bin(xxhash64("doc_id")), 64, "0"), octet_length("text")
    ).collect()
    sharded_df = shard_documents(docs_df, limit)
    assert_same_rows(
        sharded_df.select("doc_id", "shard"), expected_shards(hashed, limit)
    )
    assert_runs_no_python(sharded_df)


def test_adding_documents_only_splits_existing_shards(spark):
    rows = [(doc_id, "x" * (doc_id % 50)) for doc_id in range(300)]
    before, after = (
        dict(
            shard_documents(documents(spark, corpus), 500)
            .select("doc_id", "shard")
            .collect()
        )
        for corpus in (rows[:200], rows)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert any(after[doc_id] == shard for doc_id, shard in before.items())


def test_hot_keys_and_edge_case_rows_respect_size_limit(spark, tmp_path):
    hot_key_rows = [(7, "same", "a")] * 400 + [
        (None, "y" * (n % 90), None) for n in range(100)
    ]
    docs_df = documents(spark, [*edge_case_rows(), *hot_key_rows])
    written_df = write_shards(
        with_clashing_columns(docs_df), str(tmp_path / "shards"), 1000
    )
    assert_same_rows(written_df.select(docs_df.columns), docs_df)
    assert_own_columns_kept(written_df, ["n_bytes", "depth", "prefix", "shard"])

    shard_bytes, row_counts = Counter(), Counter()
    for shard, text in written_df.select("shard", "text").collect():
        shard_bytes[shard] += len((text or "").encode())
        row_counts[shard] += 1
    assert [
        row_counts[shard] for shard in shard_bytes if shard_bytes[shard] > 1000
    ] == [1]
    assert (
        len(list((tmp_path / "shards").glob("shard=*/*.parquet")))
        == len(shard_bytes)
        < 50
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        write_shards(documents(spark, []), str(tmp_path / "shards"), 1000).collect()
        == []
    )


def test_sample_corpus_fits_in_one_shard(spark, data_dir, sample_texts):
    expected = [
        (doc_id, len(text.encode()), "b", 0, 0) for doc_id, text in sample_texts.items()
    ]
    assert_same_rows(queries.shard_documents(spark, data_dir), expected)
