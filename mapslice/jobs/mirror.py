"""Maintain a mirror of element and feature tables, with a replication cursor for each dataset."""

import logging
import math
from bisect import bisect_right
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr

from mapslice import schema
from mapslice.functions import geometry
from mapslice.operators import assemble, changes, cleanup, features
from mapslice.operators.elements import KEY, TYPED_KEY, Elements, filter_by_element_type
from mapslice.operators.layers import stack_layers
from mapslice.runtime import (
    collect_bounded,
    literal_table,
    run_concurrently,
    stage,
    stage_keys,
    stage_with_metrics,
    tasks_sized_for,
    union_all,
)
from mapslice.store import Store, Table, build_patch

log = logging.getLogger(__name__)

CLEANUP_INTERVAL = 5

ELEMENT_TABLES = {
    f"{element_type}s": Table(
        schema.element_fields(element_type), tuple(KEY), ("id",), read_whole=True
    )
    for element_type in schema.ELEMENT_TYPES
}
LAYER_BY_TABLE = {
    "points": "point",
    "lines": "line",
    "polygons": "polygon",
    "roads": "line",
}
# Features are stored with their bounding box and sorted by its one-degree grid cell, so that single-area exports can
# use Parquet statistics for data skipping.
FEATURE_TABLES = {
    name: Table(
        {
            **schema.layer_fields(layer),
            "bbox": "struct<xmin:double,ymin:double,xmax:double,ymax:double>",
        },
        key=("dataset", "osm_id"),
        order=("floor(bbox.ymin)", "floor(bbox.xmin)", "osm_id"),
        derived={"bbox": geometry.bounding_box},
    )
    for name, layer in LAYER_BY_TABLE.items()
}
# Limits sort memory: each file is sorted by a single task, at 1 KB or more per feature.
_FEATURES_PER_FILE = 250_000


@dataclass(frozen=True)
class Progress:
    """A dataset's last applied sequence number and the number of diffs applied since its last cleanup.

    ``skipped`` lists the ranges of earlier sequence numbers that a stream advanced past without receiving.
    """

    last_seq: int | None = None
    since_cleanup: int = 0
    skipped: list[list[int]] = field(default_factory=list)

    def after(self, n_diffs: int, last_seq: int) -> "Progress":
        return replace(
            self, last_seq=last_seq, since_cleanup=self.since_cleanup + n_diffs
        )

    def after_seeing(self, seqs: Iterable[int]) -> "Progress":
        """Return the progress after ``seqs``, counting each diff once even if it is duplicated or out of order."""
        gaps = [*self.skipped, [(self.last_seq or 0) + 1, math.inf]]
        n_new = 0
        for seq in seqs:
            idx = bisect_right(gaps, [seq, math.inf]) - 1
            if idx >= 0 and seq <= gaps[idx][1]:
                remaining = [gaps[idx][0], seq - 1], [seq + 1, gaps[idx][1]]
                gaps[idx : idx + 1] = [
                    [first, last] for first, last in remaining if first <= last
                ]
                n_new += 1
        return Progress(gaps[-1][0] - 1, self.since_cleanup + n_new, gaps[:-1])


@dataclass(frozen=True)
class CatchUpResult:
    """The number of diffs applied per dataset and the keys of the affected elements."""

    diffs_applied: dict[str, int]
    affected: DataFrame


def read_progress(state: DataFrame) -> dict[str, Progress]:
    """Read progress from a ``(dataset, last_seq, since_cleanup)`` table. A null ``since_cleanup`` defaults to 0."""
    return {
        row.dataset: Progress(row.last_seq, row.since_cleanup or 0)
        for row in collect_bounded(state, "datasets")
    }


def build_state_table(
    spark: SparkSession, progress: Mapping[str, Progress]
) -> DataFrame:
    rows = [
        (dataset, value.last_seq, value.since_cleanup)
        for dataset, value in progress.items()
    ]
    return literal_table(
        spark, rows, "dataset string, last_seq bigint, since_cleanup int"
    )


def collect_datasets(df: DataFrame) -> list[str]:
    return sorted(
        row.dataset
        for row in collect_bounded(df.select("dataset").distinct(), "datasets")
    )


class Mirror:
    """Manage the tables under ``root``. Data and progress are committed together, so any run is safe to retry.

    If ``with_features`` is false, only the three element tables are maintained. If ``repair_polygons`` is true,
    self-intersecting polygons are made valid.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        with_features: bool = True,
        repair_polygons: bool = False,
    ):
        self.spark = spark
        self.with_features = with_features
        self.repair_polygons = repair_polygons
        self.store = Store(
            spark, root, {**ELEMENT_TABLES, **(FEATURE_TABLES if with_features else {})}
        )

    def progress(self) -> dict[str, Progress]:
        return {
            dataset: Progress(**value)
            for dataset, value in self.store.progress().items()
        }

    def state(self) -> DataFrame:
        return build_state_table(self.spark, self.progress())

    def elements(self, datasets: Collection[str] | None = None) -> Elements:
        return Elements(*(self.store.read(table, datasets) for table in ELEMENT_TABLES))

    def layers(self, datasets: Collection[str] | None = None) -> dict[str, DataFrame]:
        return {
            layer: self.store.read(f"{layer}s", datasets) for layer in schema.LAYERS
        }

    def features(self, datasets: Collection[str] | None = None) -> DataFrame:
        return stack_layers(self.layers(datasets))

    def load(
        self,
        elements: Elements,
        progress: Mapping[str, Progress],
        prune: Collection[str] = (),
        stage_first: bool = False,
    ) -> None:
        """Create or replace the datasets in ``progress``, dropping orphaned elements from those in ``prune``.

        The elements are scanned repeatedly, so set ``stage_first`` if they come from joins rather than file scans.
        """
        if not progress:
            return
        elements, n_ranges = elements.of_datasets(progress), {}
        if stage_first:
            with tasks_sized_for(*elements):
                elements = Elements(
                    *run_concurrently(
                        self.spark, [partial(stage, df, "elements") for df in elements]
                    )
                )

        def prepare_elements() -> dict[str, DataFrame]:
            retained = (
                cleanup.prune_orphans(elements, among=prune) if prune else elements
            )
            return dict(zip(ELEMENT_TABLES, retained))

        def prepare_features() -> dict[str, DataFrame]:
            shapes = features.build_shapes(
                elements, repair_polygons=self.repair_polygons
            )
            count_exprs = {
                f"{layer}s": count_if(col("geom_layer") == layer)
                for layer in schema.LAYERS
            }
            shapes, row_counts = stage_with_metrics(shapes, "shapes", **count_exprs)
            n_ranges.update(
                {
                    table: math.ceil(count / _FEATURES_PER_FILE)
                    for table, count in row_counts.items()
                }
            )
            return assemble.build_feature_tables(shapes)

        with tasks_sized_for(*elements):
            element_dfs, feature_dfs = run_concurrently(
                self.spark,
                [prepare_elements, prepare_features if self.with_features else dict],
            )
            self.store.replace(
                {**element_dfs, **feature_dfs}, _serialise_progress(progress), n_ranges
            )

    def apply(
        self, latest_changes: DataFrame, progress: Mapping[str, Progress]
    ) -> DataFrame:
        """Merge the latest change per element into the datasets in ``progress`` and rebuild the affected features.

        ``latest_changes`` must already be staged. Returns the keys of the affected elements.
        """
        keys = latest_changes.select(TYPED_KEY)
        deletes = latest_changes.where("op = 'delete'")
        patches = {
            table: build_patch(
                upserts, filter_by_element_type(deletes, element_type).select(KEY)
            )
            for table, element_type, upserts in zip(
                ELEMENT_TABLES,
                schema.ELEMENT_TYPES,
                Elements.split(changes.select_upserts(latest_changes)),
            )
        }
        if not self.with_features:
            self.store.update(patches, _serialise_progress(progress))
            return keys
        current_elements = self.elements(progress)
        with tasks_sized_for(*current_elements, latest_changes):
            updated_elements = changes.apply_changes(current_elements, latest_changes)
            keys = features.find_affected_elements(updated_elements, keys)
            shapes = stage(
                features.rebuild_shapes(updated_elements, keys, self.repair_polygons),
                "shapes",
            )
            for table, upserts in assemble.build_feature_tables(shapes).items():
                patches[table] = build_patch(
                    upserts, features.feature_keys(keys, LAYER_BY_TABLE[table])
                )
            self.store.update(patches, _serialise_progress(progress))
        return keys

    def clean_when_due(
        self, interval: int = CLEANUP_INTERVAL, among: Collection[str] | None = None
    ) -> list[str]:
        """Prune and compact datasets with at least ``interval`` diffs since their last cleanup; return their names."""
        due = {
            dataset: replace(value, since_cleanup=0)
            for dataset, value in self.progress().items()
            if value.since_cleanup >= interval and (among is None or dataset in among)
        }
        if due:
            elements = self.elements(due)
            with tasks_sized_for(*elements):
                pruned = cleanup.prune_orphans(elements)
                self.store.compact(
                    _serialise_progress(due),
                    instead={"ways": pruned.ways, "relations": pruned.relations},
                )
            if superseded_dirs := self.store.reclaim():
                log.warning(
                    "%d folders of earlier runs are superseded; Store.reclaim() lists them",
                    len(superseded_dirs),
                )
        return sorted(due)

    def catch_up(self, changes_df: DataFrame) -> CatchUpResult:
        """Apply all diffs after each dataset's cursor in a single commit."""
        initial_progress = self.progress()
        backlog = changes.pending(changes_df, self.state())
        backlog_summary = changes.backlog_by_dataset(backlog)
        latest_changes, stats = run_concurrently(
            self.spark,
            [
                lambda: stage_keys(changes.get_latest_changes(backlog), "changes"),
                lambda: collect_bounded(backlog_summary, "datasets"),
            ],
        )
        progress = {
            dataset: initial_progress[dataset].after(n_diffs, last_seq)
            for dataset, n_diffs, last_seq in stats
        }
        affected = (
            self.apply(latest_changes, progress)
            if progress
            else latest_changes.select(TYPED_KEY)
        )
        return CatchUpResult(
            dict.fromkeys(initial_progress, 0)
            | {dataset: n_diffs for dataset, n_diffs, _ in stats},
            affected,
        )

    def update(
        self, changes_df: DataFrame, clean_interval: int = CLEANUP_INTERVAL
    ) -> DataFrame:
        """Run the nightly update: apply pending diffs, clean up the datasets that are due, and return a report."""
        diffs_applied = self.catch_up(changes_df).diffs_applied
        return self.report(diffs_applied, self.clean_when_due(clean_interval))

    def report(
        self, diffs_applied: Mapping[str, int], cleaned: Collection[str]
    ) -> DataFrame:
        """Return the diffs applied, cleanup status, current progress and table row counts for each dataset in a run."""
        progress, cleaned = self.progress(), set(cleaned)
        rows = [
            (
                dataset,
                n_diffs,
                progress[dataset].last_seq,
                dataset in cleaned,
                progress[dataset].since_cleanup,
            )
            for dataset, n_diffs in diffs_applied.items()
        ]
        report_schema = "dataset string, diffs_applied int, last_seq bigint, cleaned boolean, since_cleanup int"
        return literal_table(self.spark, rows, report_schema).join(
            self.row_counts(diffs_applied), "dataset"
        )

    def row_counts(self, datasets: Collection[str]) -> DataFrame:
        """Count the stored rows of each given dataset, returning one ``n_<table>`` column per table."""
        tables = run_concurrently(
            self.spark,
            [partial(self.store.read, name, datasets) for name in self.store.tables],
        )
        labelled_dfs = [
            df.selectExpr("dataset", f"'{name}' AS name")
            for name, df in zip(self.store.tables, tables)
        ]
        datasets_df = literal_table(self.spark, zip(datasets), "dataset string")
        count_exprs = [
            expr(f"count_if(name = '{name}') AS n_{name}") for name in self.store.tables
        ]
        return (
            union_all([*labelled_dfs, datasets_df]).groupBy("dataset").agg(*count_exprs)
        )


def _serialise_progress(progress: Mapping[str, Progress]) -> dict[str, dict]:
    return {dataset: asdict(value) for dataset, value in progress.items()}
