"""Readers for the corpus tables, stored as Parquet in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from mapslice.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``(doc_id, text, lang, source, n_chars)``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table: ``(doc_id, quality, toxic)``. Labels are 0 or 1 and cover a subset of the documents."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``(vec_id, embedding, label)``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))
