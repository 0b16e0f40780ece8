"""List, classify and write files in the landing directory for downloads.

The layout mirrors the download site: ``<area>-latest.osm.pbf`` is a snapshot and ``<area>-updates/AAA/BBB/CCC.osc.gz``
is the diff with sequence number AAABBBCCC. File names are percent-encoded, as in their source URLs.

A *listing* is a DataFrame with one row per file and the columns ``path``, ``area``, ``dataset``, ``file_kind``,
``seq``, ``fetched_at``, ``n_bytes`` and ``location`` (the full path to read from).
"""

import posixpath
import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    expr,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    try_url_decode,
    when,
)

from mapslice import files
from mapslice.functions.text import area_to_dataset
from mapslice.runtime import (
    arrow_schema,
    locate,
    stage,
    stage_with_metrics,
    task_count,
    union_all,
)

_ENTRY_SCHEMA = "name string, n_bytes bigint, modified bigint"
_ENTRIES_PER_WALK = 2_000
_FOLDERS_PER_TASK = 1_000

_SNAPSHOT_PATTERN = r"-latest\.osm\.pbf\z"
_DIFF_PATTERN = r"-updates/([0-9]{3}/[0-9]{3}/[0-9]{3})\.osc\.gz\z"


def scan_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the landing directory recursively on the executors. ``fetched_at`` is each file's modification time."""
    landing_dir = locate(spark, landing_dir)
    if not files.exists(landing_dir):
        raise FileNotFoundError(f"there is no landing folder {landing_dir}")
    walk = partial(_walk, landing_dir, arrow_schema(_ENTRY_SCHEMA))
    file_dfs = []
    pending_dirs = spark.range(1, numPartitions=1).selectExpr("'' AS name")
    while True:
        entries = pending_dirs.mapInArrow(walk, _ENTRY_SCHEMA)
        entries, metrics = stage_with_metrics(
            entries, "landed", n_folders=count_if(isnull("n_bytes"))
        )
        file_dfs.append(entries.where("n_bytes IS NOT NULL"))
        if not metrics["n_folders"]:
            return _build_listing(union_all(file_dfs), landing_dir)
        pending_dirs = entries.where("n_bytes IS NULL").repartition(
            task_count(spark, metrics["n_folders"] / _FOLDERS_PER_TASK)
        )


def _walk(
    root: str, output_schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the files under each directory. For large trees, also yield unvisited subdirectories to redistribute."""
    for start_dir in (name for batch in batches for name in batch["name"].to_pylist()):
        pending_dirs, entries = [start_dir], []
        while pending_dirs and len(entries) + len(pending_dirs) < _ENTRIES_PER_WALK:
            parent = pending_dirs.pop()
            for name, n_bytes, modified in files.list_dir_stats(
                files.join(root, parent)
            ):
                if n_bytes is None:
                    pending_dirs.append(posixpath.join(parent, name))
                else:
                    entries.append(
                        {
                            "name": posixpath.join(parent, name),
                            "n_bytes": n_bytes,
                            "modified": modified,
                        }
                    )
        yield pa.RecordBatch.from_pylist(
            entries + [{"name": name} for name in pending_dirs], output_schema
        )


def unpack_downloads(downloads: DataFrame, landing_dir: str) -> DataFrame:
    """Write ``(path, area, fetched_at, content)`` rows as files on the executors and return the listing."""
    landing_dir = locate(downloads.sparkSession, landing_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            locations = [
                files.join(landing_dir, file_name(path))
                for path in batch["path"].to_pylist()
            ]
            for location, content in zip(locations, batch["content"]):
                if content.is_valid:
                    files.write_bytes(location, content.as_buffer())
            yield batch.drop_columns("content").append_column(
                "location", pa.array(locations, pa.string())
            )

    classified = classify(
        downloads.selectExpr("*", "CAST(octet_length(content) AS bigint) AS n_bytes")
    )
    listing_schema = (
        classified.drop("content")
        .withColumn("location", lit(None).cast("string"))
        .schema
    )
    to_write = classified.withColumn(
        "content", expr("if(file_kind = 'other', NULL, content)")
    )
    return stage(to_write.mapInArrow(write_files, listing_schema), "landed")


def file_name(path: str) -> str:
    """Percent-encode a download path as a relative name, preventing path traversal and hidden file names."""
    return re.sub(r"(?<![^/])[._/]", lambda match: f"%{ord(match[0]):02X}", quote(path))


def _build_listing(entries: DataFrame, landing_dir: str) -> DataFrame:
    """Build the listing from file entries, excluding files that Hadoop is still copying."""
    name = col("name")
    listing = entries.where(~name.endswith("._COPYING_")).select(
        coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name).alias(
            "path"
        ),
        expr("timestamp_millis(modified DIV 1000000) AS fetched_at"),
        "n_bytes",
        concat(lit(f"{files.join(landing_dir)}/"), name).alias("location"),
    )
    return classify(
        listing.withColumn(
            "area", regexp_replace("path", f"{_SNAPSHOT_PATTERN}|{_DIFF_PATTERN}", "")
        )
    )


def classify(downloads: DataFrame) -> DataFrame:
    """Add ``dataset``, ``file_kind`` (``snapshot``, ``diff`` or ``other``) and, for diffs, ``seq``."""
    suffix = expr("if(startswith(path, area), substring(path, length(area) + 1), '')")
    kind = when(suffix.rlike(rf"\A{_SNAPSHOT_PATTERN}"), "snapshot").when(
        suffix.rlike(rf"\A{_DIFF_PATTERN}"), "diff"
    )
    seq = translate(regexp_extract(suffix, rf"\A{_DIFF_PATTERN}", 1), "/", "").try_cast(
        "bigint"
    )
    return downloads.withColumns(
        {
            "dataset": area_to_dataset("area"),
            "file_kind": kind.otherwise("other"),
            "seq": seq,
        }
    )


def quarantine_file(location: str, path: str, reason: str, quarantine_dir: str) -> None:
    """Copy a download to the quarantine directory with a ``.reason.txt`` sidecar. The original is left in place."""
    target_path = files.join(quarantine_dir, file_name(path))
    with files.open_file(location) as source, files.create_file(target_path) as target:
        while chunk := source.read(files.COPY_BUFFER_BYTES):
            target.write(chunk)
    files.write_bytes(f"{target_path}.reason.txt", f"{reason}\n".encode())
