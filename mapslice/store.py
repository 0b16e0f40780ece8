"""Parquet table store with atomic multi-table commits, tracked per dataset.

Files are immutable. A commit writes a new ``<table>/commit=.../holds=...`` partition for each dataset and then
publishes a small JSON manifest that lists, per dataset, its progress and the commits of each table. A run that fails
before publishing has no visible effect. The first commit in a list is a full snapshot of the dataset; later ones are
patches, so the cost of a daily update is proportional to the size of the diff. A store supports one writer at a time.

To avoid the overhead of many small files, commits with many datasets hash the small datasets into a few shared
partitions. The manifest determines which rows of a shared partition are still live.
"""

import json
import math
import re
import zlib
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit, when

from mapslice import files, schema
from mapslice.functions.text import is_in
from mapslice.runtime import (
    collect_bounded,
    fits_broadcast,
    literal_table,
    locate,
    run_concurrently,
    broadcast_keys_if_small,
    input_size_bytes,
    union_all,
)

# Compaction targets a file size that a task can sort in memory, but goes as low as the smallest size to keep every
# core busy.
_TARGET_FILE_BYTES = 64 << 20
_SMALLEST_FILE_BYTES = 2 << 20
# Without a shuffle every task writes to every partition, so file sizes are only reasonable for a few large datasets.
_UNSHUFFLED_DATASETS = 8
_UNSHUFFLED_BYTES = 16 << 20
# Assumed upper bound on the in-memory size of a patch's keys, per byte of its files.
_COMPRESSION_RATIO = 32
# In a commit of more than _FEW_DATASETS datasets, a dedicated partition requires at least _OWN_FOLDER_ROWS rows.
_FEW_DATASETS, _OWN_FOLDER_ROWS = 64, 100_000
_N_SHARED_FOLDERS = 16


@dataclass(frozen=True)
class Table:
    """A table definition. A patch replaces all rows with a matching ``key``; files are sorted by the ``order`` SQL.

    The ``derived`` columns are computed on write. A ``read_whole`` table is always scanned in full and gains nothing
    from range partitioning, so when it is large it is written without a shuffle.
    """

    fields: Mapping[str, str]
    key: tuple[str, ...]
    order: tuple[str, ...] = ()
    folder_columns: tuple[str, ...] = ()
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    read_whole: bool = False


def build_patch(upserts_df: DataFrame, deleted_keys_df: DataFrame) -> DataFrame:
    """Build a patch that upserts the rows of ``upserts_df`` and adds tombstones for ``deleted_keys_df``."""
    return union_all([upserts_df, deleted_keys_df.withColumn("_removed", lit(True))])


class Store:
    def __init__(self, spark: SparkSession, root: str, tables: Mapping[str, Table]):
        self.spark = spark
        self.root = locate(spark, root)
        self.tables = tables
        self._written: list[files.ManagedDirectory] = []
        self._record: tuple[int, dict] = 0, {}

    def progress(self) -> dict[str, dict]:
        """Return the progress metadata recorded by each dataset's latest commit."""
        return {
            dataset: dict(entry["progress"])
            for dataset, entry in self._head()[1].items()
        }

    def read(self, table: str, datasets: Collection[str] | None = None) -> DataFrame:
        """Read the committed rows of a table, scanning only the partitions of the requested datasets."""
        return self._read(table, self._folders(table, datasets)).drop("_place")

    def replace(
        self,
        dfs: Mapping[str, DataFrame],
        progress: Mapping[str, dict],
        n_ranges: Mapping[str, int] | None = None,
    ) -> None:
        """Create or replace the given tables for the datasets in ``progress``, leaving other datasets unchanged.

        A table in ``n_ranges`` is range-partitioned on its sort order into that many partitions, as in compaction.
        """
        self._commit(dfs, progress, n_ranges=n_ranges)

    def update(
        self, patches: Mapping[str, DataFrame], progress: Mapping[str, dict]
    ) -> None:
        """Apply a patch (see :func:`build_patch`) to each of the given tables for the datasets in ``progress``."""
        self._commit(patches, progress, is_patch=True)

    def compact(
        self,
        progress: Mapping[str, dict],
        instead: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Rewrite the datasets in ``progress`` into a few files, range-partitioned on each table's sort order.

        Rows are unchanged, except in tables with replacement rows in ``instead``. Small datasets in the same shared
        partitions are copied too, with their rows and progress unchanged, so that those partitions can be reclaimed.
        """
        dfs, n_ranges = dict(instead or {}), {}
        colocated = {table: self._neighbours(table, progress) for table in self.tables}
        for table in self.tables:
            locations = self._folders(table, [*progress, *colocated[table]])
            if table not in dfs:
                dfs[table] = self._read(table, locations)
            elif colocated[table]:
                dfs[table] = union_all([dfs[table], self.read(table, colocated[table])])
            sizes = self._file_sizes(table, locations)
            parallelism = min(
                self.spark.sparkContext.defaultParallelism,
                len(sizes),
                sum(sizes) / _SMALLEST_FILE_BYTES,
            )
            n_ranges[table] = math.ceil(
                max(sum(sizes) / _TARGET_FILE_BYTES, parallelism)
            )
        self._commit(dfs, progress, n_ranges=n_ranges, carried=colocated)

    def compact_fragmented(self, max_patches: int = 16) -> None:
        """Compact the datasets in which any table has more than ``max_patches`` patches, so that reads stay cheap."""
        fragmented = {
            dataset: entry["progress"]
            for dataset, entry in self._head()[1].items()
            if any(len(refs) - 1 > max_patches for refs in entry["tables"].values())
        }
        if fragmented:
            self.compact(fragmented)
            self.reclaim()

    def reclaim(self) -> list[str]:
        """Delete the superseded partitions written by this instance.

        Returns the paths of superseded partitions from earlier runs. Other jobs may still be reading those, so they
        are left to the owner's retention policy.
        """
        referenced = {
            (files.join(self.root, table, commit), name)
            for table in self.tables
            for commit, name in _referenced_folders(self._folders(table, None))
        }

        def is_referenced(parent: str, name: str) -> bool:
            return (parent, unquote(name)) in referenced

        # An empty commit has no subdirectories, but must be retained while any dataset references it.
        live_commits = {path for path, _ in referenced}
        for commit_dir in self._written:
            if commit_dir.path in live_commits:
                commit_dir.keep_only(partial(is_referenced, commit_dir.path))
            else:
                commit_dir.remove()
        self._written = [
            commit_dir
            for commit_dir in self._written
            if commit_dir.path in live_commits
        ]
        table_paths = (files.join(self.root, table) for table in self.tables)
        commits = (
            files.join(base, commit)
            for base in table_paths
            for commit in files.list_subdirs(base)
        )
        return [
            files.join(path, name)
            for path in commits
            for name in files.list_subdirs(path)
            if not is_referenced(path, name)
        ]

    def _head(self) -> tuple[int, dict]:
        manifest_dir = files.join(self.root, "commits")
        names = files.list_file_names(manifest_dir)
        if not names:
            return 0, {}
        if (version := int(names[-1].removesuffix(".json"))) != self._record[0]:
            self._record = version, json.loads(
                files.read_bytes(files.join(manifest_dir, names[-1]))
            )
        return self._record

    def _folders(self, table: str, datasets: Collection[str] | None) -> dict[str, list]:
        """Return each dataset's commit references for a table, oldest first; ``commit/partition`` if shared."""
        schema.validate_choice(table, self.tables, "table")
        manifest = self._head()[1]
        selected = (
            manifest.keys() if datasets is None else manifest.keys() & set(datasets)
        )
        return {
            dataset: manifest[dataset]["tables"].get(table, [])
            for dataset in sorted(selected)
        }

    def _neighbours(self, table: str, datasets: Collection[str]) -> list[str]:
        """Return the other datasets to rewrite with ``datasets`` so that no live partition retains superseded rows."""
        locations, to_rewrite, visited = (
            self._folders(table, None),
            set(datasets),
            set(),
        )
        while (
            frontier := set(
                filter(
                    _is_shared,
                    {ref for name in to_rewrite for ref in locations.get(name, [])},
                )
            )
            - visited
        ):
            visited |= frontier
            to_rewrite |= {
                dataset
                for dataset, refs in locations.items()
                if not frontier.isdisjoint(refs)
            }
        return sorted(to_rewrite.difference(datasets))

    def _paths(self, table: str, locations: Mapping[str, list]) -> list[str]:
        """Return the referenced partition paths that exist. A dataset with no rows in a commit has no partition."""
        referenced = _referenced_folders(locations)
        return [
            files.join(self.root, table, commit, name)
            for commit in sorted({commit for commit, _ in referenced})
            for name in files.list_subdirs(files.join(self.root, table, commit))
            if (commit, unquote(name)) in referenced
        ]

    def _file_sizes(self, table: str, locations: Mapping[str, list]) -> list[int]:
        return [
            size
            for path in self._paths(table, locations)
            for size in files.list_file_sizes(path)
        ]

    def _read(self, table: str, locations: Mapping[str, list]) -> DataFrame:
        key = self.tables[table].key
        df = self._scan(table, locations).where("_removed IS NULL")
        if patches := {
            dataset: refs[1:] for dataset, refs in locations.items() if refs[1:]
        }:
            keys_df = self._scan(table, patches).selectExpr(
                *(f"{name} AS later_{name}" for name in (*key, "commit"))
            )
            # The last key column is the most selective, so a sort-merge join should sort by it first.
            join_expr = " AND ".join(
                [
                    *(f"{name} = later_{name}" for name in key[::-1]),
                    "`commit` < later_commit",
                ]
            )
            # File size is a poor estimate of key size for a wide table, so count the keys of larger patches.
            is_small = fits_broadcast(
                self.spark, sum(self._file_sizes(table, patches)) * _COMPRESSION_RATIO
            )
            keys_df = (
                broadcast(keys_df)
                if is_small
                else broadcast_keys_if_small(keys_df, keys_df.count())
            )
            df = df.join(keys_df, expr(join_expr), "left_anti")
        return df.drop("_removed", "commit", "holds")

    def _scan(self, table: str, locations: Mapping[str, list]) -> DataFrame:
        fields = {
            **self.tables[table].fields,
            "_removed": "boolean",
            "commit": "string",
            "holds": "string",
        }
        paths = [
            re.sub(r"([][{}*?\\])", r"\\\1", path)
            for path in self._paths(table, locations)
        ]  # Spark expands globs.
        if not paths:
            return literal_table(
                self.spark, [], schema.ddl({**fields, "_place": "bigint"})
            )
        df = (
            self.spark.read.schema(schema.ddl(fields))
            .option("basePath", files.join(self.root, table))
            .parquet(*paths)
            .selectExpr(
                "*", "xxhash64(_metadata.file_path, _metadata.row_index) AS _place"
            )
        )
        if not any(_is_shared(ref) for refs in locations.values() for ref in refs):
            return df
        if len(locations) <= _FEW_DATASETS:
            df = df.where(is_in("dataset", locations))
        live_commits = [
            (dataset, ref.partition("/")[0])
            for dataset, refs in locations.items()
            for ref in refs
        ]
        live_commits = broadcast_keys_if_small(
            literal_table(
                self.spark, live_commits, "live_dataset string, live_commit string"
            ),
            len(live_commits),
        )
        return df.join(
            live_commits,
            expr("dataset = live_dataset AND 'commit=' || `commit` = live_commit"),
            "left_semi",
        )

    def _owners(
        self, table: str, df: DataFrame, datasets: Collection[str], is_patch: bool
    ) -> set[str]:
        """Return the datasets that get a dedicated partition in a commit. Patches follow their snapshot's layout."""
        if len(datasets) <= _FEW_DATASETS:
            return set(datasets)
        if is_patch:
            locations = self._folders(table, datasets)
            return {
                dataset
                for dataset, refs in locations.items()
                if refs and not _is_shared(refs[0])
            }
        large_datasets_df = (
            df.groupBy("dataset").count().where(col("count") >= _OWN_FOLDER_ROWS)
        )
        return {
            row.dataset for row in collect_bounded(large_datasets_df, "datasets")
        }.intersection(datasets)

    def _commit(
        self,
        dfs: Mapping[str, DataFrame],
        progress: Mapping[str, dict],
        is_patch: bool = False,
        n_ranges: Mapping[str, int] | None = None,
        carried: Mapping[str, list[str]] | None = None,
    ) -> None:
        if not progress:
            return
        version, manifest = self._head()
        commit_id = f"{version + 1:010d}"
        commit_dirs = {
            table: files.ManagedDirectory(
                files.join(self.root, table), f"commit={commit_id}"
            )
            for table in dfs
        }
        self._written += commit_dirs.values()

        def write_table(table: str) -> dict[str, str]:
            datasets = [*progress, *(carried or {}).get(table, [])]
            commit_dir = commit_dirs[table]
            dedicated = self._owners(table, dfs[table], datasets, is_patch)
            is_shared = (
                ~is_in("dataset", dedicated) if len(dedicated) < len(datasets) else None
            )
            can_skip_shuffle = (
                self.tables[table].read_whole
                and not is_patch
                and len(datasets) <= _UNSHUFFLED_DATASETS
            )
            skip_shuffle = (
                can_skip_shuffle and input_size_bytes(dfs[table]) >= _UNSHUFFLED_BYTES
            )
            _write(
                dfs[table],
                self.tables[table],
                commit_dir.path,
                (n_ranges or {}).get(table, 0),
                is_shared,
                not skip_shuffle,
            )
            return {
                name: files.join(
                    commit_dir.name, "" if name in dedicated else _shared_folder(name)
                )
                for name in datasets
            }

        written_refs = run_concurrently(
            self.spark, [partial(write_table, table) for table in commit_dirs]
        )
        manifest = {
            dataset: {**entry, "tables": dict(entry["tables"])}
            for dataset, entry in manifest.items()
        }
        for dataset, value in progress.items():
            manifest.setdefault(dataset, {"tables": {}})["progress"] = dict(value)
        for table, refs in zip(commit_dirs, written_refs):
            for dataset, ref in refs.items():
                refs_by_table = manifest[dataset]["tables"]
                refs_by_table[table] = (
                    refs_by_table.get(table, []) if is_patch else []
                ) + [ref]
        if self._head()[0] != version:
            raise RuntimeError(
                f"another writer committed to {self.root} meanwhile; nothing was changed"
            )
        files.write_bytes(
            files.join(self.root, "commits", f"{commit_id}.json"),
            json.dumps(manifest).encode(),
        )


def _dataset_folder(dataset: str) -> str:
    """Return a dataset's dedicated partition name. The prefix stops Spark from reading an empty name as null."""
    return f"holds=only-{dataset}"


def _shared_folder(dataset: str) -> str:
    return f"holds=shared-{zlib.crc32(dataset.encode()) % _N_SHARED_FOLDERS}"


def _is_shared(place: str) -> bool:
    return "/" in place


def _referenced_folders(locations: Mapping[str, list]) -> set[tuple[str, str]]:
    """Return the ``(commit, partition)`` directory pairs that the datasets reference."""
    parts = (
        (dataset, ref.partition("/"))
        for dataset, refs in locations.items()
        for ref in refs
    )
    return {
        (commit, shared or _dataset_folder(dataset))
        for dataset, (commit, _, shared) in parts
    }


def _write(
    df: DataFrame,
    table: Table,
    path: str,
    n_ranges: int,
    is_shared: Column | None,
    shuffle: bool,
) -> None:
    bucket, partition_cols, dataset_cols = (
        expr("concat('only-', dataset)"),
        ["holds", *table.folder_columns],
        [],
    )
    if is_shared is not None:
        bucket = when(
            is_shared, expr(f"concat('shared-', crc32(dataset) % {_N_SHARED_FOLDERS})")
        ).otherwise(bucket)
        dataset_cols = ["dataset"]
    sort_cols = [expr(sql) for sql in (*partition_cols, *dataset_cols, *table.order)]
    df = df.withColumns(
        {"holds": bucket, **{name: derive() for name, derive in table.derived.items()}}
    )
    if shuffle and n_ranges > 1:
        # Break ties on the hash of the row's source position, so that even skewed sort keys are split across tasks.
        df = df.repartitionByRange(
            n_ranges, *sort_cols, *({"_place"} & set(df.columns))
        )
    elif shuffle:
        # Rebalancing coalesces a small dataset into one file and splits a large one across many tasks.
        df = df.hint("rebalance", *partition_cols)
    df.drop("_place").sortWithinPartitions(*sort_cols).write.partitionBy(
        *partition_cols
    ).parquet(path)
