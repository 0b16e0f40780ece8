"""Streaming jobs that ingest the landing directory into a change table or sync it directly to a mirror."""

import logging
import threading
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from mapslice import files
from mapslice.jobs.mirror import CLEANUP_INTERVAL, Mirror
from mapslice.jobs.sync import sync_mirror
from mapslice.runtime import (
    locate,
    hint_shuffle_join,
    stage,
    stage_with_count,
    staging_scope,
    task_count,
)
from mapslice.sources import downloads, landing, osc
from mapslice.streaming import feed

log = logging.getLogger(__name__)

RECHECK_SECONDS = 300

_FILE_VERSION_SQL = "xxhash64(n_bytes, fetched_at)"
_NOTICE_SCHEMA = (
    "path string, n_bytes bigint, location string, area string, dataset string, file_kind string, seq bigint,"
    " file_version bigint"
)


def follow_downloads(
    mirror: Mirror,
    landing_dir: str,
    read_pages: Callable[[], DataFrame],
    checkpoint: str,
    clean_interval: int = CLEANUP_INTERVAL,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Sync the mirror whenever snapshots or diffs are added or replaced in ``landing_dir``.

    Spark's file source emits each path once, in no guaranteed order, but diffs must be applied without gaps and may be
    refetched. The stream therefore only triggers the sync; the directory listing and cursors determine what to apply.
    """
    spark, last_fingerprint = mirror.spark, None

    def sync_if_changed(_batch_df: DataFrame, _batch_id: int) -> None:
        nonlocal last_fingerprint
        with staging_scope(spark):
            listing_df = landing.scan_landing(spark, landing_dir)
            if (
                fingerprint := listing_df.agg(
                    expr(f"bit_xor(xxhash64(path, {_FILE_VERSION_SQL}))")
                ).first()[0]
            ) != last_fingerprint:
                sync_mirror(
                    mirror, listing_df, read_pages(), clean_interval=clean_interval
                )
                last_fingerprint = fingerprint

    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return feed.start(
        spark,
        rate_stream.writeStream.foreachBatch(sync_if_changed),
        checkpoint,
        trigger_interval,
    )


def ingest_diff_files(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    quarantine_dir: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the changes and receipt row of each new diff in ``landing_dir`` to a Parquet table, exactly once.

    An unreadable file produces only a receipt and is copied to ``quarantine_dir``. It is retried when its size or
    timestamp changes, which is checked at startup and every ``RECHECK_SECONDS`` while the query is polling.

    The executors list the directory and write a notification for each new file under ``checkpoint``, and the stream
    reads those notifications. Spark's built-in file source would collect the full listing on the driver for every batch.
    """
    landing_dir, table_path = locate(spark, landing_dir), locate(spark, table_path)
    arrived_dir, refetched_dir = (
        locate(spark, files.join(checkpoint, name)) for name in ("arrived", "refetched")
    )
    for queue_dir in (arrived_dir, refetched_dir):
        files.make_dir(queue_dir)
    next_recheck = time.monotonic()

    def discover_files() -> None:
        nonlocal next_recheck
        with staging_scope(spark):
            diff_files_df = _select_diff_files(landing.scan_landing(spark, landing_dir))
            _enqueue_new_files(spark, diff_files_df, table_path, arrived_dir)
            if time.monotonic() >= next_recheck:
                _enqueue_refetched_files(
                    spark, diff_files_df, table_path, refetched_dir
                )
                next_recheck = time.monotonic() + RECHECK_SECONDS

    def poll_for_files(interval_seconds: int) -> None:
        while not query.awaitTermination(interval_seconds):
            try:
                discover_files()
            except Exception:
                log.exception(
                    "%s could not be listed; trying again in %d s",
                    landing_dir,
                    interval_seconds,
                )

    discover_files()
    poll_seconds = trigger_interval and _poll_interval_seconds(spark, trigger_interval)
    reader = spark.readStream.schema(_NOTICE_SCHEMA).options(
        **feed.NO_AGE_LIMIT_OPTIONS
    )
    diff_stream = (
        reader.parquet(arrived_dir)
        .union(reader.parquet(refetched_dir))
        .repartition(task_count(spark, 1))
    )
    writer = (
        downloads.decode_splits(diff_stream, quarantine_dir)
        .writeStream.format("parquet")
        .option("path", table_path)
    )
    query = feed.start(spark, writer, checkpoint, trigger_interval)
    if trigger_interval:
        threading.Thread(
            target=poll_for_files, args=(poll_seconds,), daemon=True
        ).start()
    return query


def _poll_interval_seconds(spark: SparkSession, trigger_interval: str) -> int:
    seconds_df = spark.range(1).select(
        unix_seconds(timestamp_seconds(lit(0)) + lit(trigger_interval).cast("interval"))
    )
    return min(max(seconds_df.first()[0] or 0, 1), RECHECK_SECONDS)


def _select_diff_files(listing_df: DataFrame) -> DataFrame:
    return (
        listing_df.where("file_kind = 'diff'")
        .withColumn("file_version", expr(_FILE_VERSION_SQL))
        .drop("fetched_at")
    )


def _enqueue_new_files(
    spark: SparkSession, diff_files_df: DataFrame, table_path: str, queue_dir: str
) -> None:
    """Enqueue files that have neither a notification nor an ingestion receipt."""
    known_paths_df = spark.read.schema(_NOTICE_SCHEMA).parquet(queue_dir).select("path")
    if files.list_file_names(table_path):
        known_paths_df = known_paths_df.union(
            read_ingested(spark, table_path)
            .where("element_type IS NULL")
            .select("path")
        )
    new_files_df, n_new = stage_with_count(
        diff_files_df.join(hint_shuffle_join(known_paths_df), "path", "left_anti"),
        "arrived",
    )
    if n_new:
        new_files_df.write.mode("append").parquet(queue_dir)


def _enqueue_refetched_files(
    spark: SparkSession, diff_files_df: DataFrame, table_path: str, queue_dir: str
) -> None:
    """Enqueue files that failed every previous attempt and have since changed, unless a retry is already pending."""
    if not files.list_file_names(table_path):
        return
    receipts_by_path = (
        read_ingested(spark, table_path).where("element_type IS NULL").groupBy("path")
    )
    failed_df = receipts_by_path.agg(
        collect_list("file_version").alias("tried"), count("n_elements").alias("n_good")
    )
    failed_df, n_failed = stage_with_count(failed_df.where("n_good = 0"), "failed")
    if n_failed:
        retry_counts_df = (
            spark.read.schema(diff_files_df.schema)
            .parquet(queue_dir)
            .groupBy("path")
            .agg(count("*").alias("n_notices"))
        )
        changed_df = diff_files_df.join(failed_df, "path").join(
            retry_counts_df, "path", "left"
        )
        changed_df = changed_df.where(
            "coalesce(n_notices, 0) < size(tried) AND NOT array_contains(tried, file_version)"
        )
        if not (
            changed_df := stage(changed_df.select(diff_files_df.columns), "refetched")
        ).isEmpty():
            changed_df.write.mode("append").parquet(queue_dir)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the committed changes and per-file receipts. Receipt rows have a null ``element_type``."""
    return spark.read.schema(downloads.DECODED_SCHEMA).parquet(table_path)


def summarise_diffs(ingested_df: DataFrame) -> DataFrame:
    """Return the change count per operation and the ``last_edit`` timestamp for each readable diff."""
    op_counts = [count_if(col("op") == op).alias(f"n_{op}") for op in osc.OPS]
    return (
        ingested_df.where("error IS NULL")
        .groupBy("area", "seq")
        .agg(*op_counts, F.max("edited_at").alias("last_edit"))
    )
