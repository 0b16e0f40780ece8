"""Parse published diffs from fetched index pages and determine which are pending for each mirror."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    translate,
)

from mapslice.functions.text import area_to_dataset
from mapslice.operators.changes import pending

_FOLDER_PATTERN = r"/([0-9]{3}/[0-9]{3})/\z"
# Match an ``a`` element whose own href is a diff. Other attributes are skipped, including their quoted values.
_OTHER_ATTRIBUTES_PATTERN = r"""(?:\s++|[^\s>"']++|"[^"]*+"|'[^']*+')*?"""
_DIFF_LINK_PATTERN = (
    r"<[aA](?=\s)"
    + _OTHER_ATTRIBUTES_PATTERN
    + r"""(?<=[\s"'])(?i:href)\s*=\s*(["'])([0-9]{3})\.osc\.gz\1"""
)
_COMMENT_PATTERN = r"(?s)<!--.*?-->"


def parse_diff_links(pages: DataFrame) -> DataFrame:
    """Return ``area``, ``diff_url``, ``dataset``, ``seq`` and ``fetched_at`` for each diff link on each page.

    The sequence number combines both directory names and the file name, so it is continuous across directories.
    """
    links = regexp_extract_all(
        regexp_replace("html", _COMMENT_PATTERN, ""), lit(_DIFF_LINK_PATTERN), 2
    )
    folder = translate(regexp_extract("url", _FOLDER_PATTERN, 1), "/", "")
    return (
        pages.where(col("url").rlike(_FOLDER_PATTERN))
        .select(
            "area",
            "url",
            "fetched_at",
            folder.alias("folder"),
            explode(array_distinct(links)).alias("file"),
        )
        .select(
            "area",
            concat("url", "file", lit(".osc.gz")).alias("diff_url"),
            area_to_dataset("area").alias("dataset"),
            concat("folder", "file").try_cast("bigint").alias("seq"),
            "fetched_at",
        )
    )


def change_manifest(pages: DataFrame) -> DataFrame:
    """Return one row per published diff, with its ``dataset`` and ``first_seen`` timestamp."""
    diffs = parse_diff_links(pages).groupBy("area", "diff_url", "dataset", "seq")
    return diffs.agg(F.min("fetched_at").alias("first_seen"))


def latest_sequence(pages: DataFrame) -> DataFrame:
    """Return ``latest_seq``, the highest published sequence number, per area in ``pages``; null if none is listed."""
    seqs = (
        parse_diff_links(pages)
        .select("area", "seq")
        .unionByName(pages.select("area"), allowMissingColumns=True)
    )
    return seqs.groupBy("area").agg(F.max("seq").alias("latest_seq"))


def starting_cursors(snapshots: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``last_seq`` per area: the latest diff listed as of the snapshot's fetch time, and so included in it."""
    snapshot_times = snapshots.select("area", col("fetched_at").alias("snapshot_at"))
    latest_per_fetch = (
        parse_diff_links(pages)
        .groupBy("area", "fetched_at")
        .agg(F.max("seq").alias("seq"))
    )
    as_of_snapshot = latest_per_fetch.join(snapshot_times, "area").where(
        "fetched_at <= snapshot_at"
    )
    return as_of_snapshot.groupBy("area").agg(F.max("seq").alias("last_seq"))


def with_apply_order(diffs: DataFrame) -> DataFrame:
    """Number each dataset's distinct pending diffs and flag those contiguous with the cursor as ``ready``."""
    apply_order = row_number().over(Window.partitionBy("dataset").orderBy("seq"))
    return diffs.withColumn("apply_order", apply_order).withColumn(
        "ready", expr("seq = last_seq + apply_order")
    )


def pending_diffs(pages: DataFrame, state: DataFrame) -> DataFrame:
    """Return the diffs to download: those published after each mirror's cursor, with their apply order."""
    diffs = pending(parse_diff_links(pages), state).groupBy(
        "dataset", "seq", "last_seq"
    )
    return with_apply_order(diffs.agg(F.min("diff_url").alias("diff_url"))).drop(
        "last_seq"
    )


def replication_lag(pages: DataFrame, state: DataFrame) -> DataFrame:
    """Return each area's replication lag in diffs and its next action: ``import``, ``update`` or ``none``."""
    return (
        latest_sequence(pages)
        .withColumn("dataset", area_to_dataset("area"))
        .join(state.select("dataset", "last_seq"), "dataset", "left")
        .selectExpr(
            "area",
            "dataset",
            "latest_seq",
            "last_seq",
            "if(latest_seq < last_seq, 0, latest_seq - last_seq) AS diffs_behind",
            "CASE WHEN last_seq IS NULL THEN 'import' WHEN latest_seq > last_seq THEN 'update' ELSE 'none' END"
            " AS next_action",
        )
    )
