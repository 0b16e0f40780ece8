"""Queries over the download site's feed and the downloaded files."""

from pyspark.sql import DataFrame, SparkSession

from mapslice.functions.tags import ref_text, tag_text
from mapslice.plans import query
from mapslice.runtime import new_output_path, staging_path
from mapslice.sinks.tables import write_table
from mapslice.sources import downloads, feed
from mapslice.sources.landing import unpack_downloads
from mapslice.sources.tables import read_table

_ELEMENT_COLUMNS = ("element_type", "id", "version", "edited_at", "uid", "lon", "lat")


def _stage_downloads(spark: SparkSession, data_dir: str, suffix: str = "") -> DataFrame:
    landed_files = read_table(spark, data_dir, "landed_files")
    return unpack_downloads(
        landed_files.where(landed_files["path"].endswith(suffix)),
        staging_path(spark, "landing"),
    )


def _readable_rows(decoded: downloads.DecodeResult) -> DataFrame:
    """Write a table of unreadable files to download again and return the rows from the readable files."""
    write_table(
        decoded.receipts.where("error IS NOT NULL"),
        new_output_path(decoded.rows.sparkSession, "unreadable"),
    )
    return decoded.rows


@query
def read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all elements from the readable snapshot files."""
    elements = _readable_rows(
        downloads.read_snapshots(_stage_downloads(spark, data_dir, ".osm.pbf"))
    )
    return elements.select("area", *_ELEMENT_COLUMNS, ref_text(), tag_text())


@query
def read_diff_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all changes from the readable diff files."""
    changes = _readable_rows(
        downloads.read_diffs(_stage_downloads(spark, data_dir, ".osc.gz"))
    )
    return changes.select(
        "area", "seq", "op", *_ELEMENT_COLUMNS, ref_text(), tag_text()
    )


@query
def check_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate downloads by fully decoding them, quarantine failures, and return each file's status."""
    results = downloads.check_files(
        _stage_downloads(spark, data_dir), new_output_path(spark, "quarantine")
    )
    return results.select(
        "path", "area", "file_kind", "seq", "n_bytes", "readable", "n_elements"
    )


@query
def change_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the diffs linked from the fetched index pages."""
    return feed.change_manifest(read_table(spark, data_dir, "feed_pages"))


@query
def pending_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pending diffs in download order and how far each mirror can advance without a sequence gap."""
    return feed.pending_diffs(
        read_table(spark, data_dir, "feed_pages"),
        read_table(spark, data_dir, "mirror_state"),
    )


@query
def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the replication lag and recommended action for each area's mirror."""
    return feed.replication_lag(
        read_table(spark, data_dir, "feed_pages"),
        read_table(spark, data_dir, "mirror_state"),
    )
