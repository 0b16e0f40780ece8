"""Streaming helpers for the change feed, a directory that receives Parquet change files as diffs arrive."""

import threading
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, unix_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mapslice.operators import changes
from mapslice.runtime import (
    default_settings,
    broadcast_keys_if_small,
    stage_micro_batch,
    staging_scope,
    task_settings,
)
from mapslice.sources.tables import SCHEMAS

# By default, Spark skips files that are more than a week older than the newest file seen.
NO_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

# State must be retained for arbitrarily late data, so keep it on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


def read_change_stream(
    spark: SparkSession, feed_dir: str, max_files: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["map_changes"]).options(
        **NO_AGE_LIMIT_OPTIONS
    )
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(feed_dir)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query from ``checkpoint``, polling every ``trigger_interval`` if set, or else stopping once caught up.

    The state store defaults to RocksDB unless the session overrides it. The session configuration is left unchanged.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with _query_start_lock, default_settings(
        spark, _STATE_SETTINGS | task_settings(spark)
    ):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def follow_latest_changes(
    stream: DataFrame,
    baseline_df: DataFrame,
    batch_handler: Callable[[DataFrame], None],
    checkpoint: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``batch_handler`` for each micro-batch with the latest change for every affected element.

    ``baseline_df`` holds the stream's starting cursors and must be the same on every restart. The state store retains
    the latest change per element, including deletes, so late and duplicate rows only re-emit the same change.
    ``batch_handler`` must be idempotent.
    """
    return follow_updates(
        changes.get_latest_changes(changes.pending(stream, baseline_df)),
        batch_handler,
        checkpoint,
        trigger_interval,
    )


def follow_updates(
    aggregated_df: DataFrame,
    batch_handler: Callable[[DataFrame], None],
    checkpoint: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``batch_handler`` with the aggregate rows updated by each micro-batch, staged as a static table."""
    spark = aggregated_df.sparkSession

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with staging_scope(spark):
            batch_handler(
                broadcast_keys_if_small(*stage_micro_batch(spark, batch_df, "batch"))
            )

    return start(
        spark,
        aggregated_df.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint,
        trigger_interval,
    )


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, n_batches: int = 3
) -> Iterator[DataFrame]:
    """Split an archived table into equal arrival-time intervals for replay through a streaming job."""
    arrival_seconds = unix_seconds(arrival_col)
    min_seconds, max_seconds = df.agg(
        F.min(arrival_seconds), F.max(arrival_seconds)
    ).first()
    batch_index = floor(
        (arrival_seconds - (min_seconds or 0))
        * n_batches
        / ((max_seconds or 0) - (min_seconds or 0) + 1)
    )
    return (df.where(batch_index == i) for i in range(n_batches))
