"""Spark session setup, staging of intermediate results, and size guards for broadcasts and collects."""

import atexit
import math
import re
import tempfile
import threading
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mapslice import files
from mapslice.functions.text import is_in

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.mapslice.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20
_KEY_BYTES = 128
_MAX_LITERALS = 256
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_STORED_BYTES_PER_PARTITION = 128 << 20

# Performance-only settings. Rows with 70 columns and nested geometry generate methods too large for the JVM to
# JIT-compile, and geometry costs far more time per shuffled byte than adaptive query execution (AQE) assumes.
TUNING = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# IDs and node lists take about 30x more space in a sort than in a file or shuffle, so default-sized partitions would
# spill. The files are written once and read several times, which justifies the stronger compression.
_DENSE_BYTES_PER_PARTITION = 4 << 20
_DENSE_TUNING = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
# In local mode, listing directories on the driver is faster than launching a listing job.
_LOCAL_TUNING = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "2000"}

_lock = threading.Lock()
_local_folders: dict[str, str] = {}
_staging_folders: dict[str, files.ManagedDirectory] = {}
_scoped_folder: ContextVar[files.ManagedDirectory | None] = ContextVar(
    "scoped_folder", default=None
)


def build_session(
    app_name: str = "mapslice", master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for the mapslice jobs. The jobs also run on any other session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            **(settings or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # A DataFrame keeps its size-based join hint when reused outside a join. Suppress the warning Spark logs each time.
    log4j = spark._jvm.org.apache.logging.log4j
    log4j.core.config.Configurator.setLevel(
        "org.apache.spark.sql.catalyst.analysis.HintErrorLogger", log4j.Level.ERROR
    )
    return tune(spark)


def tune(spark: SparkSession) -> SparkSession:
    """Apply ``TUNING`` and parallelism defaults based on the core count, without overriding existing settings."""
    _apply_conf_defaults(
        spark,
        TUNING | task_settings(spark) | (_LOCAL_TUNING if _is_local(spark) else {}),
    )
    return spark


def task_settings(spark: SparkSession) -> dict[str, str]:
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = str(n_cores if _is_local(spark) else max(200, 4 * n_cores))
    return {
        "spark.sql.shuffle.partitions": n_tasks,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": n_tasks,
    }


def _apply_conf_defaults(spark: SparkSession, defaults: dict[str, str]) -> list[str]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def default_settings(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for config keys that the session has not set."""
    applied_keys = _apply_conf_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and qualified Path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def locate(spark: SparkSession, path: str) -> str:
    """Resolve a path to the fully qualified URI Spark would read, applying the default file system and ViewFS mounts.

    This prevents tasks that open files directly from treating it as an executor-local path.
    """
    fs, hadoop_path = _hadoop_path(spark, path)
    missing_segments = []
    while not fs.exists(hadoop_path) and not hadoop_path.isRoot():
        missing_segments.insert(0, hadoop_path.getName())
        hadoop_path = hadoop_path.getParent()
    if fs.getScheme() != "viewfs":
        return files.join(hadoop_path.toString(), *missing_segments)
    if (
        missing_segments
    ):  # A directory must exist to be resolved through the mount table.
        hadoop_path = hadoop_path.suffix(f"/{missing_segments.pop(0)}")
        fs.mkdirs(hadoop_path)
    return files.join(fs.resolvePath(hadoop_path).toString(), *missing_segments)


def tune_shuffle_partitions(spark: SparkSession, folder: str) -> None:
    """Scale the initial shuffle partition count to the size of ``folder``. AQE coalesces any excess partitions."""
    fs, hadoop_path = _hadoop_path(spark, folder)
    if (
        fs.exists(hadoop_path)
        and spark.conf.get(_INITIAL_PARTITIONS_SETTING, None) is None
    ):
        n_partitions = math.ceil(
            fs.getContentSummary(hadoop_path).getLength() / _STORED_BYTES_PER_PARTITION
        )
        if n_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
            spark.conf.set(_INITIAL_PARTITIONS_SETTING, n_partitions)


def input_size_bytes(*dfs: DataFrame) -> int:
    """Return the total size of the DataFrames' distinct input files."""
    spark = dfs[0].sparkSession
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    uri_class = spark._jvm.java.net.URI
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    paths = (
        path_class(uri_class(uri))
        for uri in {uri for df in dfs for uri in df.inputFiles()}
    )
    return sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )


@contextmanager
def tasks_sized_for(*dfs: DataFrame) -> Iterator[None]:
    """Temporarily scale the partition count with input size to keep tasks small. Existing settings take precedence."""
    spark = dfs[0].sparkSession
    defaults = TUNING | _DENSE_TUNING
    n_partitions = math.ceil(input_size_bytes(*dfs) / _DENSE_BYTES_PER_PARTITION)
    if n_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        defaults[_INITIAL_PARTITIONS_SETTING] = str(n_partitions)
    with default_settings(spark, defaults):
        yield


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return (
            folder if re.match(r"(?!viewfs:)\w+:/", folder) else locate(spark, folder)
        )
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    with _lock:
        if sc.applicationId not in _local_folders:
            _local_folders[sc.applicationId] = "file:" + tempfile.mkdtemp(
                prefix="mapslice-"
            )
        return _local_folders[sc.applicationId]


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, for output with no caller-specified location."""
    return files.join(shared_folder(spark), files.unique_name(f"mapslice-{label}"))


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up the block's staging and shuffle files by the time it exits, so they do not accumulate in long jobs."""
    staging_dir = files.ManagedDirectory(shared_folder(spark), "mapslice-staging")
    token = _scoped_folder.set(staging_dir)
    try:
        with default_settings(
            spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
        ):
            yield
    finally:
        _scoped_folder.reset(token)
        staging_dir.remove()


def staging_path(spark: SparkSession, label: str) -> str:
    """Return a unique staging path, deleted when its staging scope ends or, if unscoped, on application exit."""
    if scoped_dir := _scoped_folder.get():
        return files.join(scoped_dir.path, files.unique_name(label))
    parent = shared_folder(spark)
    with _lock:
        if parent not in _staging_folders:
            _staging_folders[parent] = files.ManagedDirectory(
                parent, "mapslice-staging"
            )
            atexit.register(_staging_folders[parent].remove)
        return files.join(_staging_folders[parent].path, files.unique_name(label))


def stage(df: DataFrame, label: str, *folder_columns: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory, partitioned by ``folder_columns``, and read it back.

    This truncates lineage, survives executor loss, and gives the planner accurate sizes for choosing join strategies.
    """
    spark = df.sparkSession
    path = staging_path(spark, label)
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path, None, folder_columns
    )
    return spark.read.schema(df.schema).parquet(path)


def stage_with_metrics(
    df: DataFrame, label: str, *folder_columns: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`stage`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return stage(observed_df, label, *folder_columns), observation.get


def stage_micro_batch(
    spark: SparkSession, batch_df: DataFrame, label: str
) -> tuple[DataFrame, int]:
    """Stage and count a micro-batch, reading it back through ``spark`` because its own session has AQE disabled."""
    batch_df.write.parquet(path := staging_path(spark, label))
    staged_df = spark.read.schema(batch_df.schema).parquet(path)
    return staged_df, staged_df.count()


def stage_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like :func:`stage`, but also return the row count."""
    staged_df, metrics = stage_with_metrics(df, label, rows=count("*"))
    return staged_df, metrics["rows"]


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Spark estimates an exploded table's size from its source and could broadcast it."""
    return df.hint("merge")


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    return n_bytes <= int(
        spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def broadcast_if_small(df: DataFrame, n_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``n_bytes`` is within ``spark.mapslice.maxBroadcastBytes``, else a sort-merge join."""
    return (
        broadcast(df)
        if fits_broadcast(df.sparkSession, n_bytes)
        else hint_shuffle_join(df)
    )


def keys_fit_broadcast(spark: SparkSession, n_rows: int) -> bool:
    return fits_broadcast(spark, n_rows * _KEY_BYTES)


def broadcast_keys_if_small(keys: DataFrame, n_rows: int) -> DataFrame:
    """Choose a join hint for narrow rows by row count. Keys compress too well for on-disk size to be reliable."""
    return broadcast_if_small(keys, n_rows * _KEY_BYTES)


def stage_keys(keys: DataFrame, label: str) -> DataFrame:
    """Stage join keys used to filter large tables, with a broadcast or sort-merge hint based on the row count."""
    return broadcast_keys_if_small(*stage_with_count(keys, label))


def stage_lookup(rows: DataFrame, label: str, extra_bytes: Column) -> DataFrame:
    """Like :func:`stage_keys`, but add ``extra_bytes`` of string or array data per row to the size estimate."""
    staged_df, metrics = stage_with_metrics(
        rows, label, n_bytes=F.sum(coalesce(extra_bytes, lit(0)) + _KEY_BYTES)
    )
    return broadcast_if_small(staged_df, metrics["n_bytes"] or 0)


def task_count(spark: SparkSession, work_units: float) -> int:
    """Return the task count for expensive per-row work: one per work unit, and at least one per core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(work_units))


def collect_bounded(df: DataFrame, description: str, limit: int = 100_000) -> list[Row]:
    """Collect a config or per-dataset metadata table. Raise instead of truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}; split the run")
    return rows


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from config rows, with a size known to the planner."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows], arrow_schema(spark_schema)
    )
    return spark.createDataFrame(table, spark_schema)


def of_datasets(rows: DataFrame, datasets: Collection[str]) -> DataFrame:
    """Filter rows to the given datasets. Long lists use a semi join, as literals would bloat every downstream plan."""
    if len(datasets) <= _MAX_LITERALS:
        return rows.where(is_in("dataset", datasets))
    datasets_df = literal_table(
        rows.sparkSession, zip(datasets), "listed_dataset string"
    )
    return rows.join(
        broadcast_keys_if_small(datasets_df, len(datasets)),
        F.expr("dataset = listed_dataset"),
        "left_semi",
    )


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable]) -> list:
    """Run independent Spark jobs concurrently, so straggler tasks in one job do not leave executors idle."""
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    result_df, *other_dfs = dfs
    for df in other_dfs:
        result_df = result_df.unionByName(df, allowMissingColumns=True)
    return result_df
