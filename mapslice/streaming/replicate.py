"""Replicate the change feed to a mirror."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list
from pyspark.sql.streaming import StreamingQuery

from mapslice.jobs.mirror import CLEANUP_INTERVAL, Mirror
from mapslice.operators.elements import filter_by_element_type
from mapslice.runtime import collect_bounded, union_all
from mapslice.streaming import feed

_DIFF = "diff"


def replicate(
    mirror: Mirror,
    stream: DataFrame,
    baseline_df: DataFrame,
    checkpoint: str,
    clean_interval: int | None = CLEANUP_INTERVAL,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into the mirror, committing the rows and the cursor atomically.

    Diffs may arrive out of order, and replaying a batch is idempotent. Every diff counts once towards the next cleanup,
    even if it is late or all its changes are superseded. Set ``clean_interval`` to ``None`` to disable cleanup.
    """

    def merge_batch(latest_df: DataFrame) -> None:
        previous_progress = mirror.progress()
        dataset_seqs = collect_bounded(
            filter_by_element_type(latest_df, _DIFF)
            .groupBy("dataset")
            .agg(collect_list("seq")),
            "datasets",
        )
        if progress := {
            dataset: previous_progress[dataset].after_seeing(seqs)
            for dataset, seqs in dataset_seqs
            if dataset in previous_progress
        }:
            mirror.apply(latest_df.where(col("element_type") != _DIFF), progress)
        if clean_interval is not None:
            mirror.clean_when_due(clean_interval)
        mirror.store.compact_fragmented()

    # Track each diff as a synthetic element so it appears in the batch even if all its changes are superseded.
    diff_markers_df = stream.selectExpr(
        "dataset", "seq", "change_no", f"'{_DIFF}' AS element_type", "seq AS id"
    )
    return feed.follow_latest_changes(
        union_all([stream, diff_markers_df]),
        baseline_df,
        merge_batch,
        checkpoint,
        trigger_interval,
    )
