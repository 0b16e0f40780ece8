"""Queries that replay archived changes and downloads through the streaming jobs.

The archive is replayed in arrival order, in three batches. The job stops after each batch and resumes from its
checkpoint for the next, as a scheduled job would.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mapslice import files
from mapslice.functions.arrays import size_or_zero
from mapslice.functions.tags import n_refs
from mapslice.jobs.mirror import Mirror
from mapslice.operators.elements import TYPED_KEY
from mapslice.plans import inputs, query
from mapslice.runtime import new_output_path, staging_path
from mapslice.sources.landing import unpack_downloads
from mapslice.sources.tables import read_elements, read_table
from mapslice.streaming import diff_files, feed
from mapslice.streaming.activity import Activity
from mapslice.streaming.area_points import AreaPoints
from mapslice.streaming.replicate import replicate
from mapslice.streaming.tag_counts import TagCounts


def _replay_changes(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
) -> None:
    replay_dir = staging_path(spark, "replay")
    feed_dir = files.join(replay_dir, "feed")
    checkpoint = files.join(replay_dir, "checkpoint")
    for batch in feed.split_by_arrival_time(
        read_table(spark, data_dir, "map_changes"), "landed_at"
    ):
        batch.write.mode("append").parquet(feed_dir)
        start_query(
            feed.read_change_stream(spark, feed_dir), checkpoint
        ).awaitTermination()


@query
def replicate_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream changes into the stored element tables and return their final contents."""
    elements = read_elements(spark, data_dir)
    baseline = read_table(spark, data_dir, "mirror_state")
    mirror = Mirror(spark, new_output_path(spark, "mirror"), with_features=False)
    mirror.load(
        elements, inputs.get_progress_by_dataset(spark, data_dir, elements.stacked())
    )
    _replay_changes(
        spark,
        data_dir,
        lambda stream, checkpoint: replicate(
            mirror, stream, baseline, checkpoint, clean_interval=None
        ),
    )
    stored = mirror.elements().stacked().join(mirror.state(), "dataset")
    return stored.select(
        *TYPED_KEY,
        "version",
        "lon",
        "lat",
        n_refs(),
        size_or_zero("tags").alias("n_tags"),
        "last_seq"
    )


@query
def stream_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored tag counts from the change stream and return the final counts."""
    elements = read_elements(spark, data_dir)
    baseline = read_table(spark, data_dir, "mirror_state")
    tag_counts = TagCounts(spark, new_output_path(spark, "tag-counts"))
    tag_counts.load(
        elements, inputs.get_progress_by_dataset(spark, data_dir, elements.stacked())
    )
    _replay_changes(
        spark,
        data_dir,
        lambda stream, checkpoint: tag_counts.follow(stream, baseline, checkpoint),
    )
    return tag_counts.counts()


@query
def stream_country_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each country's stored point extract from the change stream and return the final extracts."""
    nodes = read_table(spark, data_dir, "map_nodes")
    baseline = read_table(spark, data_dir, "mirror_state")
    extracts = AreaPoints(
        spark,
        new_output_path(spark, "country-points"),
        inputs.level_index(spark, data_dir, "country"),
    )
    extracts.load(nodes, inputs.get_progress_by_dataset(spark, data_dir, nodes))
    _replay_changes(
        spark,
        data_dir,
        lambda stream, checkpoint: extracts.follow(stream, baseline, checkpoint),
    )
    return extracts.points().selectExpr(
        "boundary_id",
        "dataset",
        "id AS osm_id",
        "version",
        "lon",
        "lat",
        "tags['name'] AS name",
    )


@query
def stream_changes_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count node edits and editors per province and day from the change stream."""
    activity = Activity(
        spark,
        new_output_path(spark, "activity"),
        inputs.level_index(spark, data_dir, "province"),
    )
    _replay_changes(spark, data_dir, activity.follow)
    return activity.counts()


@query
def stream_diff_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest diff files into a table as they arrive and summarize each diff."""
    landing_dir = staging_path(spark, "landing")
    checkpoint = staging_path(spark, "checkpoint")
    table_path = new_output_path(spark, "changes")
    quarantine_path = new_output_path(spark, "quarantine")
    files.make_dir(landing_dir)
    for batch in feed.split_by_arrival_time(
        read_table(spark, data_dir, "landed_files"), "fetched_at"
    ):
        unpack_downloads(batch, landing_dir)
        diff_files.ingest_diff_files(
            spark, landing_dir, table_path, quarantine_path, checkpoint
        ).awaitTermination()
    return diff_files.summarise_diffs(diff_files.read_ingested(spark, table_path))
