"""Sync a mirror from downloaded files. ``landing`` is a file listing from :mod:`mapslice.sources.landing`."""

import logging
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count, expr

from mapslice.functions.text import is_in, split_list
from mapslice.jobs.mirror import CLEANUP_INTERVAL, Mirror, Progress, build_state_table
from mapslice.operators import changes
from mapslice.operators.elements import Elements
from mapslice.runtime import (
    collect_bounded,
    literal_table,
    run_concurrently,
    broadcast_keys_if_small,
    stage_keys,
)
from mapslice.sources import downloads, feed

log = logging.getLogger(__name__)

_EMPTY_FILE_STATS = Row(bad_snapshot=False, n_diffs=0, n_ready=0, first_bad=None)


@dataclass(frozen=True)
class SyncResult:
    """The result of a sync run.

    report: one row per mirrored area.
    problems: ``(area, seq, problem)`` rows for files that must be downloaded again.
    imported: the newly imported datasets.
    superseded: directories from earlier runs that the mirror no longer references after a cleanup. A run deletes only
        its own output, so the owner should delete these once no reader needs them.
    """

    report: DataFrame
    problems: DataFrame
    imported: list[str]
    superseded: list[str]


def import_snapshots(
    mirror: Mirror, landing: DataFrame, pages: DataFrame, areas=None
) -> DataFrame:
    """Create or replace the dataset of every area that has a snapshot, in a single set of Spark jobs.

    Returns each area's ``status`` and row counts. An area is skipped if its file cannot be decoded (``unreadable``) or
    if no index page identifies the diffs already included in the snapshot (``no_cursor``).
    """
    snapshots = _filter_areas(landing, areas).where("file_kind = 'snapshot'")
    area_rows, decoded = run_concurrently(
        mirror.spark,
        [
            lambda: _list_areas(snapshots, pages),
            lambda: downloads.read_snapshots(snapshots),
        ],
    )
    unreadable = {
        row.area
        for row in collect_bounded(decoded.receipts.where("error IS NOT NULL"), "areas")
    }
    rows = [
        (
            row.area,
            row.dataset,
            _import_status(row, row.area in unreadable),
            row.last_seq,
        )
        for row in area_rows
    ]
    progress = {
        dataset: Progress(last_seq)
        for _, dataset, status, last_seq in rows
        if status == "imported"
    }
    mirror.load(Elements.split(decoded.rows), progress)
    report = literal_table(
        mirror.spark,
        rows,
        "area string, dataset string, status string, last_seq bigint",
    )
    counts = mirror.row_counts(progress)
    return report.join(counts, "dataset", "left").select(
        *report.columns, *counts.columns[1:]
    )


def sync_mirror(
    mirror: Mirror,
    landing: DataFrame,
    pages: DataFrame,
    areas=None,
    clean_interval: int = CLEANUP_INTERVAL,
) -> SyncResult:
    """Sync ``areas`` (a comma-separated list): import new ones, apply pending diffs, and run any cleanups that are due.

    Each area stops before its first missing or unreadable diff. A new area is updated and pruned before its features
    are built, so it is written only once.
    """
    landing = _filter_areas(landing, areas)
    existing = mirror.progress()
    area_rows = _list_areas(landing, pages)
    initial_progress = {
        row.dataset: Progress(row.last_seq) for row in area_rows
    } | existing
    cursor_rows = [
        (dataset, value.last_seq, dataset not in existing)
        for dataset, value in initial_progress.items()
    ]
    cursors = literal_table(
        mirror.spark, cursor_rows, "dataset string, last_seq bigint, is_new boolean"
    )
    is_pending = expr("(file_kind = 'snapshot' AND is_new) OR seq > last_seq")
    decoded = downloads.decode(landing.join(cursors, "dataset").where(is_pending))
    file_stats = {
        row.dataset: row
        for row in collect_bounded(
            _summarise_receipts(decoded.receipts, cursors), "areas"
        )
    }

    diff_counts, problems = _plan_catch_up(
        area_rows, file_stats, initial_progress, existing
    )
    progress = {
        dataset: initial_progress[dataset].after(
            n, initial_progress[dataset].last_seq + n
        )
        for dataset, n in diff_counts.items()
    }
    to_import = {
        dataset: value for dataset, value in progress.items() if dataset not in existing
    }
    cleaned = (
        _import_with_diffs(mirror, decoded.rows, to_import, clean_interval)
        if to_import
        else []
    )
    if to_update := {
        dataset: value
        for dataset, value in progress.items()
        if dataset in existing and diff_counts[dataset]
    }:
        mirror.apply(_stage_changes_up_to(decoded.rows, to_update), to_update)
    cleaned += mirror.clean_when_due(
        clean_interval, among=diff_counts.keys() & existing.keys()
    )

    area_lookup = literal_table(
        mirror.spark,
        [(row.area, row.dataset) for row in area_rows],
        "area string, dataset string",
    )
    report = mirror.report(diff_counts, set(cleaned))
    return SyncResult(
        area_lookup.join(report, "dataset").select("area", *report.columns),
        literal_table(
            mirror.spark, problems, "area string, seq bigint, problem string"
        ),
        sorted(to_import),
        mirror.store.reclaim() if existing.keys() & set(cleaned) else [],
    )


def _filter_areas(landing: DataFrame, areas) -> DataFrame:
    return landing if areas is None else landing.where(is_in("area", split_list(areas)))


def _list_areas(landing: DataFrame, pages: DataFrame) -> list[Row]:
    """Collect one row for each area that has downloaded files.

    Each row includes ``dataset``, ``has_snapshot``, the snapshot's ``last_seq`` and the feed's ``latest_seq``.
    """
    areas = (
        landing.where("file_kind != 'other'")
        .groupBy("area", "dataset")
        .agg(expr("any(file_kind = 'snapshot') AS has_snapshot"))
        .join(
            feed.starting_cursors(landing.where("file_kind = 'snapshot'"), pages),
            "area",
            "left",
        )
        .join(feed.latest_sequence(pages), "area", "left")
    )
    area_rows = collect_bounded(areas, "areas")
    if duplicates := [
        dataset
        for dataset, n_areas in Counter(row.dataset for row in area_rows).items()
        if n_areas > 1
    ]:
        raise ValueError(
            f"different areas would overwrite each other as {', '.join(duplicates)}"
        )
    return area_rows


def _import_status(area: Row, is_unreadable: bool) -> str:
    if area.has_snapshot and not is_unreadable and area.last_seq is not None:
        return "imported"
    status = (
        "missing"
        if not area.has_snapshot
        else "unreadable" if is_unreadable else "no_cursor"
    )
    log.warning("the snapshot of %s is not imported: %s", area.area, status)
    return status


def _summarise_receipts(receipts: DataFrame, cursors: DataFrame) -> DataFrame:
    """Aggregate file decoding results by dataset.

    Returns a ``bad_snapshot`` flag, the diff count (``n_diffs``), the number of consecutive readable diffs after the
    cursor (``n_ready``) and the sequence number of the first unreadable diff (``first_bad``).
    """
    first_bad_seq = expr(
        "min(if(error IS NULL, NULL, seq)) OVER (PARTITION BY dataset)"
    )
    running_count = expr("count(seq) OVER (PARTITION BY dataset ORDER BY seq)")
    return (
        receipts.join(cursors, "dataset")
        .withColumns({"first_bad": first_bad_seq, "n_so_far": running_count})
        .groupBy("dataset", "first_bad")
        .agg(
            expr("any(seq IS NULL AND error IS NOT NULL) AS bad_snapshot"),
            count("seq").alias("n_diffs"),
            expr(
                "count_if(seq = last_seq + n_so_far AND (first_bad IS NULL OR seq < first_bad)) AS n_ready"
            ),
        )
    )


def _plan_catch_up(
    areas: list[Row],
    file_stats: dict[str, Row],
    initial_progress: dict[str, Progress],
    existing: Collection[str],
) -> tuple[dict[str, int], list[tuple]]:
    """Return the number of diffs to apply per dataset and an ``(area, seq, problem)`` tuple for each blocked area."""
    diff_counts, problems = {}, []
    for row in areas:
        stats = file_stats.get(row.dataset, _EMPTY_FILE_STATS)
        if (
            row.dataset not in existing
            and (status := _import_status(row, stats.bad_snapshot)) != "imported"
        ):
            problems.append((row.area, None, status))
            continue
        diff_counts[row.dataset] = stats.n_ready
        next_seq = initial_progress[row.dataset].last_seq + stats.n_ready + 1
        if stats.n_diffs > stats.n_ready or (row.latest_seq or 0) >= next_seq:
            problems.append(
                (
                    row.area,
                    next_seq,
                    "unreadable" if stats.first_bad == next_seq else "missing",
                )
            )
            log.warning("%s stops before diff %d, which is %s", *problems[-1])
    return diff_counts, problems


def _stage_changes_up_to(df: DataFrame, progress: dict[str, Progress]) -> DataFrame:
    end_cursors = broadcast_keys_if_small(
        build_state_table(df.sparkSession, progress), len(progress)
    )
    return stage_keys(
        changes.get_latest_changes(
            df.join(end_cursors, "dataset").where("seq <= last_seq")
        ),
        "changes",
    )


def _import_with_diffs(
    mirror: Mirror, df: DataFrame, progress: dict[str, Progress], clean_interval: int
) -> list[str]:
    to_clean = [
        dataset
        for dataset, value in progress.items()
        if value.since_cleanup >= clean_interval
    ]
    snapshots = Elements.split(df.where("seq IS NULL"))
    elements = changes.apply_changes(snapshots, _stage_changes_up_to(df, progress))
    reset_progress = {
        dataset: Progress(progress[dataset].last_seq) for dataset in to_clean
    }
    mirror.load(elements, progress | reset_progress, prune=to_clean, stage_first=True)
    return to_clean
