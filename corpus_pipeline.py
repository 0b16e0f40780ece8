"""Build a tokenised training mix from raw documents: filter, deduplicate, redact, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables, and processes the full
output of the previous stage. All stages except the last preserve the input columns. Text is never truncated, null text
is treated as empty, null and duplicate ids are allowed, identical rows are treated like any other duplicates, extra
columns of any name pass through unchanged, and every stage accepts an empty DataFrame.

To bound executor memory, stages that run Python code set a small batch size unless the session already sets one.
:func:`run` restores those settings when it finishes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from mapslice.llm import jaccard_join, mixing, queries, secret_scan, toxicity
from mapslice.llm.batches import SMALL_BATCH_CONF, use_small_batches
from mapslice.llm.tables import read_documents
from mapslice.runtime import default_settings, staging_path, staging_scope
from mapslice.sinks.tables import write_table


def _select_with_row_struct(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's input columns plus a ``row`` struct that keeps the original row from being overwritten."""
    return docs.select(*input_cols, struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    use_small_batches(spark)
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by Jaccard similarity of five-word shingles (threshold 0.8), keeping the lowest id per group."""
    use_small_batches(spark)
    return jaccard_join.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with ``[SECRET]`` and update ``n_chars``. Documents without credentials are unchanged."""
    redacted = secret_scan.redact_secrets(
        secret_scan.find_secrets(_select_with_row_struct(docs, "doc_id", "text"))
    )
    n_chars = when(size("spans") > 0, length("text")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return redacted.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the cyclic source weights 1, 2, 3, 1, ..., capped at three epochs."""
    mix_plan = mixing.plan_mix(
        _select_with_row_struct(docs, "doc_id", "text", "source"),
        queries.cyclic_weights(docs),
    )
    return mixing.explode_epochs(mix_plan).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, with checksums of the ids and the decoded text."""
    use_small_batches(spark)
    encoded = queries.encode_with_checksums(docs)
    return encoded.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "lang",
        "source",
        "token_ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("mix_sources", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet in shared storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage_fn in STAGES:
        path = staging_path(spark, name)
        with default_settings(spark, SMALL_BATCH_CONF), staging_scope(spark):
            docs = write_table(stage_fn(spark, docs, sf_dir), path)
    return docs
