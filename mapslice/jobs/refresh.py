"""Incrementally refresh published archives, rewriting only those whose content has changed.

Each archive stores a digest of its features in its zip comment, so stale archives are detected from the files
themselves and a run can be interrupted and retried at any point. A separate ledger table stores feature fingerprints,
which are used to count the features added to and removed from each archive.
"""

import zipfile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    md5,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from mapslice import files, schema
from mapslice.functions import geometry
from mapslice.functions.identity import fingerprint
from mapslice.jobs.export import ExportOptions, extract_all_areas
from mapslice.runtime import (
    locate,
    run_concurrently,
    stage,
    stage_keys,
    tasks_sized_for,
    union_all,
)
from mapslice.sinks import gis
from mapslice.store import Store, Table

_LAYER_KEY = [*gis.TARGET_KEY, "geom_layer"]
_ENTRY_KEY = [*_LAYER_KEY, "feature"]
_LEDGER_TABLE = Table(
    {
        **dict.fromkeys(["dataset", *_LAYER_KEY], "string"),
        "feature": "struct<high:bigint,low:bigint>",
    },
    tuple(_ENTRY_KEY),
)


def refresh_archives(
    features: DataFrame,
    boundaries: DataFrame,
    out_dir: str,
    ledger_dir: str,
    level: str,
    options: ExportOptions = ExportOptions(),
) -> DataFrame:
    """Refresh the archive of every area at ``level`` from ``features``, skipping archives that are up to date.

    Returns one row per ``archive`` and ``geom_layer`` with the feature counts ``n_before``, ``n_after``, ``n_added``
    and ``n_removed`` relative to the last completed run, plus a ``rewritten`` flag. A modified feature counts as both
    removed and added.
    """
    spark = features.sparkSession
    extension = gis.resolve_format(options.file_format).extension
    ledger = Store(spark, ledger_dir, {"features": _LEDGER_TABLE})
    ledger_dataset = f"{level}.{extension}"
    with tasks_sized_for(features):
        extracts, rows = extract_all_areas(
            features, boundaries, level, options, _with_fingerprints
        )
        rows = stage(rows, "current")
        targets = stage_keys(
            _plan_archives(rows, extracts, locate(spark, out_dir), extension),
            "archives",
        )

        def rewrite_stale_archives() -> None:
            if not (stale_targets := targets.where("rewritten")).isEmpty():
                rows_to_write = rows.join(
                    stale_targets, gis.TARGET_KEY, "left_semi"
                ).drop("feature")
                gis.write_archives(
                    rows_to_write,
                    stale_targets,
                    out_dir,
                    options.file_format,
                    is_staged=True,
                )

        def build_change_report() -> DataFrame:
            return stage(
                _summarise_changes(
                    ledger.read("features", [ledger_dataset]), rows, targets
                ),
                "report",
            )

        _, report = run_concurrently(
            spark, [rewrite_stale_archives, build_change_report]
        )
        ledger.replace(
            {
                "features": rows.select(
                    lit(ledger_dataset).alias("dataset"), *_ENTRY_KEY
                )
            },
            {ledger_dataset: {}},
        )
    return report


def _plan_archives(
    rows: DataFrame, extracts: DataFrame, out_dir: str, extension: str
) -> DataFrame:
    """Return each target's ``archive`` path, content digest (``comment``) and whether it must be ``rewritten``."""
    hash_sums = (
        F.sum(col("feature")[part].cast("decimal(38, 0)")) for part in ("high", "low")
    )
    return (
        union_all(
            [
                rows.select(*gis.TARGET_KEY, "feature"),
                extracts.where("NOT refused").select(gis.TARGET_KEY),
            ]
        )
        .groupBy(gis.TARGET_KEY)
        .agg(md5(concat_ws(":", count("feature"), *hash_sums)).alias("comment"))
        .withColumn("archive", gis.archive_path(extension))
        .withColumn(
            "rewritten", ~_read_archive_comment(out_dir).eqNullSafe(col("comment"))
        )
    )


def _with_fingerprints(rows: DataFrame) -> DataFrame:
    """Add a ``feature`` fingerprint column.

    A relation's rings may be stitched in any order and direction, so they are hashed by their undirected edges.
    """

    def hash_undirected_edge(edge: Column) -> Column:
        endpoint_hashes = xxhash64(edge["x1"], edge["y1"]), xxhash64(
            edge["x2"], edge["y2"]
        )
        return xxhash64(least(*endpoint_hashes), greatest(*endpoint_hashes))

    def hash_ring(ring: Column) -> Column:
        edges = F.slice(geometry.ring_edges(ring), 1, size(ring) - 1)
        return xxhash64(sort_array(transform(edges, hash_undirected_edge)))

    is_relation_polygon = expr("geom_layer = 'polygon' AND osm_id < 0")
    ring_hashes = when(
        is_relation_polygon, sort_array(transform(geometry.rings(), hash_ring))
    )
    ring_hashes = ring_hashes.otherwise(
        transform(geometry.rings(), lambda ring: xxhash64(ring))
    )
    feature_hash = fingerprint(["geom_layer", "osm_id", "packed_tags", "outline"])
    return (
        rows.withColumn("outline", ring_hashes)
        .withColumn("feature", feature_hash)
        .drop("outline")
    )


def _read_archive_comment(out_dir: str) -> Column:
    """Return the zip comment of each ``archive``, or null if the file is missing or corrupt."""

    def read_comment(path: str) -> str | None:
        try:
            with files.open_file(files.join(out_dir, path)) as stream, zipfile.ZipFile(
                stream
            ) as archive:
                return archive.comment.decode(errors="replace")
        except (FileNotFoundError, zipfile.BadZipFile, pa.ArrowInvalid):
            return None

    def read_comments(paths: pa.Array) -> pa.Array:
        return pa.array(map(read_comment, paths.to_pylist()), pa.string())

    return arrow_udf(read_comments, "string")("archive")


def _summarise_changes(
    previous_df: DataFrame, current_df: DataFrame, targets: DataFrame
) -> DataFrame:
    conditions = {
        "n_before": "was",
        "n_after": "stays",
        "n_added": "stays AND NOT was",
        "n_removed": "was AND NOT stays",
    }
    layer_counts = (
        previous_df.selectExpr(*_ENTRY_KEY, "true AS was")
        .union(current_df.selectExpr(*_ENTRY_KEY, "false AS was"))
        .groupBy(_ENTRY_KEY)
        .agg(F.max("was").alias("was"), (~F.min("was")).alias("stays"))
        .groupBy(_LAYER_KEY)
        .agg(
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    target_layers = targets.withColumn("geom_layer", explode(lit(list(schema.LAYERS))))
    summary = target_layers.join(layer_counts, _LAYER_KEY, "left").fillna(
        0, list(conditions)
    )
    return summary.select("archive", "geom_layer", *conditions, "rewritten")
