"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and applies one operator to a whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2, size

from mapslice.llm import (
    bpe,
    mixing,
    personal_data,
    secret_scan,
    sharding,
    spans,
    token_counts,
    toxicity,
)
from mapslice.llm.embedding_dedup import find_near_duplicate_vectors
from mapslice.llm.jaccard_join import jaccard_components
from mapslice.llm.tables import read_documents, read_embeddings, read_labels
from mapslice.llm.vocabulary import tokenizer_path
from mapslice.operators.ranking import number_rows
from mapslice.runtime import new_output_path, stage

SHARD_BYTES = 16 << 20
COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 512


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a new shared directory in shards of up to 16 MiB of text and return the shard assignments."""
    manifest = sharding.write_shards(
        read_documents(spark, data_dir), new_output_path(spark, "shards"), SHARD_BYTES
    )
    return manifest.select("doc_id", "n_bytes", "shard", "depth", "prefix")


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 512-token context window."""
    counts = token_counts.count_tokens(
        read_documents(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def encode_with_checksums(docs: DataFrame) -> DataFrame:
    """Add each document's token ids, along with checksums of the ids and the decoded text."""
    encoded = bpe.encode(docs, tokenizer_path(ENCODING_TOKENIZER), decode_back=True)
    return encoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the checksums of its token ids and decoded text."""
    encoded = encode_with_checksums(read_documents(spark, data_dir))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources in code point order, with null last."""
    sources = (
        docs.select("source")
        .distinct()
        .selectExpr("source", "source IS NULL AS unnamed", "0 AS corpus")
    )
    ranked_sources = number_rows(
        stage(sources, "sources"), ["corpus"], ["unnamed", "source"], "place"
    )
    return ranked_sources.selectExpr("source", "(place - 1) % 3 + 1 AS weight")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix capped at 3 epochs per source."""
    docs = read_documents(spark, data_dir)
    sizes = stage(
        docs.select("doc_id", "source", mixing.word_count().alias("size")), "sizes"
    )
    planned = mixing.plan_mix(sizes, cyclic_weights(sizes), size=col("size"))
    return planned.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def build_span_report(
    scanned_docs: DataFrame, base_rules: Sequence[spans.Rule]
) -> DataFrame:
    """Summarise each document's ``spans``: a count per base rule, a checksum of those spans, and all spans as text."""
    kinds = [rule.kind for rule in base_rules]
    all_spans = col("spans")
    counts = (
        size(spans.filter_by_kind(all_spans, kind)).cast("bigint").alias(f"n_{kind}")
        for kind in kinds
    )
    checksum = sha2(
        spans.format_spans(spans.filter_by_kind(all_spans, *kinds)), 256
    ).alias("base_sha256")
    return scanned_docs.select(
        "doc_id", *counts, checksum, spans.format_spans(all_spans).alias("spans")
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of password assignments, access keys, long hex strings and other credentials per document."""
    return build_span_report(
        secret_scan.find_secrets(read_documents(spark, data_dir)),
        secret_scan.BASE_RULES,
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of PII entities, and of terms that could disclose them, per document."""
    return build_span_report(
        personal_data.sanitise(read_documents(spark, data_dir)), personal_data.DETECTORS
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking those whose five-word shingle sets have a Jaccard similarity of at least 0.8."""
    return jaccard_components(read_documents(spark, data_dir))


def deduplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links (same label, cosine similarity >= 0.93), its cluster, and whether it is kept."""
    return find_near_duplicate_vectors(read_embeddings(spark, data_dir))


def is_held_out() -> Column:
    """Return a predicate that selects a deterministic 20% of document ids as the holdout set for model evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, excluding the holdout set."""
    return toxicity.train(
        read_documents(spark, data_dir),
        read_labels(spark, data_dir).where(~is_held_out()),
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label at a 0.5 threshold, and supporting passages."""
    scored = toxicity.score_toxicity(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "passages"
    )
