"""Write feature sets of any size as zipped or unzipped GIS files.

Geometry is projected and encoded in parallel, then records are range-partitioned, sorted and their attributes unpacked.
Each layer file is built and compressed in its own task, so the archive task only concatenates compressed members. An
extract is always one archive; a shapefile over the format's 2 GB limit is split into parts within it, such as
``kenya_lines.shp`` and ``kenya_lines.2-of-2.shp``. Tasks write to a hidden staging directory, and files are committed
to their final paths only after all tasks succeed.
"""

import math
import posixpath
import zipfile
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import json
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    ceil,
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    from_json,
    greatest,
    lit,
    map_concat,
    octet_length,
    pmod,
    sequence,
    struct,
)

from mapslice import files, schema
from mapslice.functions import geometry
from mapslice.kernels.arrays import build_struct_array
from mapslice.operators.layers import pack_tags, unpack_tags
from mapslice.runtime import (
    arrow_schema,
    locate,
    stage,
    stage_keys,
    stage_with_metrics,
    task_count,
    union_all,
)
from mapslice.sinks import shapefile, spatialite
from mapslice.sinks.projected import LayerFile, project_pieces

MANIFEST_SCHEMA = "folder string, stem string, geom_layer string, path string, n_features bigint, n_bytes bigint, modified bigint"
TARGET_KEY = ["folder", "stem"]
WORK_DIR_SETTING = "spark.mapslice.sqliteWorkDir"

_LAYER_KEY = [*TARGET_KEY, "geom_layer"]
_FILE_KEY = [*_LAYER_KEY, "part"]
_SORT_COLUMNS = [*_FILE_KEY, "section", "osm_id", "place"]
_FILE_FIELDS = "folder string, stem string, geom_layer string, part int"
_RUN_SCHEMA = f"{_FILE_FIELDS}, section int, osm_id bigint, place bigint, path string, start bigint"
_MEMBERS_SCHEMA = f"{_FILE_FIELDS}, comment string, path string, n_features bigint"
_HEADER, _SHAPES, _ROWS = range(3)
_BYTES_PER_TASK, _RENAMES_PER_TASK = 32 << 20, 100


@dataclass(frozen=True)
class Format:
    """An output format. With ``max_bytes`` set, shapes and fixed-width attributes go in two size-limited files."""

    extension: str
    encode_shape: Callable[[str, list[float], list[list[bytes]]], bytes | None]
    write: Callable[[LayerFile], int]
    max_bytes: int | None = None
    clockwise: bool = False


FORMATS = {
    "sqlite": Format("sqlite", spatialite.encode_shape, spatialite.write),
    "spatialite": Format("spatialite", spatialite.encode_shape, spatialite.write),
    "shp": Format(
        "shp",
        shapefile.encode_shape,
        shapefile.write,
        shapefile.MAX_FILE_BYTES,
        clockwise=True,
    ),
}


@dataclass(frozen=True)
class WriteResult:
    """The ``manifest`` (one row per file and layer, paths relative to the output directory) and ``packed`` features."""

    manifest: DataFrame
    packed: DataFrame

    @property
    def features(self) -> DataFrame:
        return unpack_tags(self.packed)


def resolve_format(file_format: Format | str) -> Format:
    return (
        file_format
        if isinstance(file_format, Format)
        else FORMATS[schema.validate_choice(file_format, FORMATS, "format")]
    )


def archive_path(extension: str) -> Column:
    """Return the archive path for a ``(folder, stem)`` target, relative to the output directory."""
    return expr(
        f"concat_ws('/', nullif(folder, ''), stem || '.{extension}.zip') AS archive"
    )


def write_archives(
    features_df: DataFrame,
    targets_df: DataFrame,
    out_dir: str,
    file_format: Format | str,
    is_staged: bool = False,
) -> WriteResult:
    """Write a three-layer ``<folder>/<stem>.<format>.zip`` for each ``(folder, stem)`` in ``targets_df``.

    ``features_df`` holds all layers and is keyed to its targets by the same two columns. Empty layers and targets are
    also written. The optional ``comment`` column of ``targets_df`` sets the archive comment. If ``is_staged`` is set,
    the features are assumed to be cheap to re-read, so their geometry is not staged again for the result.
    """
    return _write(
        features_df,
        targets_df,
        out_dir,
        resolve_format(file_format),
        zipped=True,
        is_staged=is_staged,
    )


def write_layers(
    features_df: DataFrame, out_dir: str, file_format: Format | str
) -> WriteResult:
    """Write ``<dataset>/<layer>s.<format>`` for all three layers of each dataset, skipping rows with a null ID."""
    folder = expr("replace(replace(url_encode(dataset), '.', '%2E'), '*', '%2A')")
    keyed_df = features_df.withColumns(
        {"folder": folder, "stem": col("geom_layer")}
    ).drop("dataset")
    targets_df = _explode_layers(keyed_df.select("folder").distinct()).withColumn(
        "stem", col("geom_layer")
    )
    return _write(
        keyed_df.where("osm_id IS NOT NULL"),
        targets_df,
        out_dir,
        resolve_format(file_format),
        zipped=False,
    )


def _explode_layers(targets_df: DataFrame) -> DataFrame:
    if "geom_layer" in targets_df.columns:
        return targets_df
    return targets_df.withColumn("geom_layer", explode(lit(list(schema.LAYERS))))


def _write(
    features_df: DataFrame,
    targets_df: DataFrame,
    out_dir: str,
    file_format: Format,
    zipped: bool,
    is_staged: bool = False,
) -> WriteResult:
    spark = features_df.sparkSession
    packed_df = pack_tags(features_df)
    out_dir = locate(spark, out_dir)

    def encode(layers: pa.Array, pieces: pa.Array) -> pa.Array:
        return _encode_shapes(file_format, layers, pieces)

    encode_udf = arrow_udf(
        encode, "shape binary, xmin double, ymin double, xmax double, ymax double"
    )
    encoded_df = packed_df.withColumn(
        "_record", encode_udf("geom_layer", "geom.pieces")
    )
    staged_df, metrics = stage_with_metrics(
        encoded_df.drop("geom") if is_staged else encoded_df,
        "to-write",
        n_bytes=F.sum(octet_length("_record.shape") + octet_length("packed_tags")),
    )
    attribute_columns = [
        f"`{name}`"
        for name in staged_df.columns
        if name not in (*_LAYER_KEY, "geom", "_record")
    ]
    # Hash each row's position in the staged files so even duplicates sort and partition deterministically on retries.
    tiebreaker = "xxhash64(_metadata.file_name, _metadata.row_index) AS place"
    records_df = staged_df.selectExpr(
        *_LAYER_KEY,
        "1 AS part",
        "osm_id",
        tiebreaker,
        "_record.*",
        f"struct({', '.join(attribute_columns)}) AS row",
    )
    comment_expr = "comment" if "comment" in targets_df.columns else "'' AS comment"
    headers_df = _explode_layers(targets_df).selectExpr(
        *_LAYER_KEY, comment_expr, "1 AS part", "1 AS n_parts"
    )
    if file_format.max_bytes:
        records_df, headers_df = _split_into_parts(
            records_df, headers_df, file_format.max_bytes
        )
        sections = {_SHAPES: records_df.drop("row"), _ROWS: records_df.drop("shape")}
    else:
        sections = {_ROWS: records_df}
    n_tasks = max(
        task_count(spark, (metrics["n_bytes"] or 0) / _BYTES_PER_TASK),
        len(schema.LAYERS),
    )
    sorted_df = (
        union_all(
            df.drop(*geometry.BBOX_FIELDS).withColumn("section", lit(section))
            for section, df in sections.items()
        )
        .repartitionByRange(n_tasks, *_SORT_COLUMNS)
        .sortWithinPartitions(*_SORT_COLUMNS)
    )
    row_schema = arrow_schema(records_df.schema["row"].dataType)
    staging_dir = files.ManagedDirectory(out_dir, ".unfinished")
    scratch_dir = files.join(staging_dir.path, files.unique_name(".pieces"))
    work_dir = spark.conf.get(WORK_DIR_SETTING, None) or files.to_local_path(
        staging_dir.path
    )
    store_runs = partial(
        _store_runs, row_schema, scratch_dir, arrow_schema(_RUN_SCHEMA)
    )
    build_layer_file = partial(_build_layer_file, row_schema, work_dir)
    try:
        runs_df = stage(sorted_df.mapInArrow(store_runs, _RUN_SCHEMA), "runs")
        index_df = union_all([headers_df.withColumn("section", lit(_HEADER)), runs_df])
        by_file_df = index_df.repartitionById(
            n_tasks, _file_partition_id(n_tasks)
        ).sortWithinPartitions(*_SORT_COLUMNS)
        if zipped:
            write_members = partial(
                _write_members, file_format, build_layer_file, scratch_dir
            )
            members_df = _map_sorted_groups(
                by_file_df, _FILE_KEY, write_members, _MEMBERS_SCHEMA
            )
            members_df = members_df.repartition(
                n_tasks, *TARGET_KEY
            ).sortWithinPartitions(*_FILE_KEY)
            written_df = _map_sorted_groups(
                members_df,
                TARGET_KEY,
                partial(_merge_archive_members, file_format, staging_dir.path),
                MANIFEST_SCHEMA,
            )
        else:
            write_unzipped = partial(
                _write_unzipped, file_format, build_layer_file, staging_dir.path
            )
            written_df = _map_sorted_groups(
                by_file_df, _FILE_KEY, write_unzipped, MANIFEST_SCHEMA
            )
        manifest_df = _commit_files(written_df, staging_dir.path, out_dir)
    finally:
        staging_dir.remove()
    return WriteResult(
        manifest_df, packed_df if is_staged else staged_df.drop("_record")
    )


def _encode_shapes(file_format: Format, layers: pa.Array, pieces: pa.Array) -> pa.Array:
    layers = layers.to_numpy(zero_copy_only=False)
    bboxes, pieces = project_pieces(
        pieces, (layers == "polygon") & file_format.clockwise
    )
    shapes = pa.array(
        map(file_format.encode_shape, layers, bboxes.T.tolist(), pieces), pa.binary()
    )
    return build_struct_array(
        shape=shapes, xmin=bboxes[0], ymin=bboxes[1], xmax=bboxes[2], ymax=bboxes[3]
    )


def _split_into_parts(
    records_df: DataFrame, headers_df: DataFrame, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split layers into parts until every file fits ``max_bytes``, and add file stats to each header as ``totals``."""
    while True:
        stats_df = _compute_file_stats(records_df)
        size_ratio = (
            shapefile.estimate_max_file_bytes(
                col("totals"), len(records_df.schema["row"].dataType)
            )
            / max_bytes
        )
        header_stats_df, metrics = stage_with_metrics(
            headers_df.join(stats_df, _FILE_KEY, "left"),
            "files",
            n_too_large=count_if(size_ratio > 1),
            n_hopeless=count_if((size_ratio > 1) & (col("totals.n_rows") == 1)),
        )
        if metrics["n_hopeless"]:
            raise ValueError(
                f"a single feature needs more than the {max_bytes} bytes that a file can hold"
            )
        if not metrics["n_too_large"]:
            return records_df, header_stats_df
        required_parts = (
            ceil(F.max("n_parts") * greatest(F.max(size_ratio), lit(1)))
            .cast("int")
            .alias("n_parts")
        )
        part_counts_df = stage_keys(
            header_stats_df.groupBy(*_LAYER_KEY, "comment").agg(required_parts), "parts"
        )
        headers_df = part_counts_df.withColumn(
            "part", explode(sequence(lit(1), "n_parts"))
        )
        records_df = records_df.join(part_counts_df.drop("comment"), _LAYER_KEY)
        records_df = records_df.withColumn(
            "part", expr("int(pmod(place, n_parts)) + 1")
        ).drop("n_parts")


def _compute_file_stats(records_df: DataFrame) -> DataFrame:
    """Compute each file's row count, total shape bytes, extent, and maximum byte width of each non-null attribute."""
    non_tag_columns = (
        name
        for name in records_df.schema["row"].dataType.names
        if name != "packed_tags"
    )
    attributes = map_concat(
        from_json("row.packed_tags", "map<string,string>"),
        create_map(
            *(
                entry
                for name in non_tag_columns
                for entry in (lit(name), col("row")[name].cast("string"))
            )
        ),
    )
    widths_df = (
        records_df.select(*_FILE_KEY, explode(attributes))
        .groupBy(*_FILE_KEY, "key")
        .agg(F.max(octet_length("value")).alias("width"))
        .where("width IS NOT NULL")
    )
    totals = struct(
        count("shape").alias("n_rows"),
        F.sum(octet_length("shape")).alias("shape_bytes"),
        array(F.min("xmin"), F.min("ymin"), F.max("xmax"), F.max("ymax")).alias(
            "extent"
        ),
        expr("collect_list((key, width)) FILTER (WHERE key IS NOT NULL) AS widths"),
    )
    return (
        union_all([records_df.drop("row"), widths_df])
        .groupBy(_FILE_KEY)
        .agg(totals.alias("totals"))
    )


def _commit_files(written_df: DataFrame, staging_dir: str, out_dir: str) -> DataFrame:
    """Run the write, then commit the files. Archives and first-part main files go last, as completion markers."""
    is_commit_marker = col("path").rlike(rf"(\.zip|s\.({'|'.join(FORMATS)}))\z")
    manifest_df, counts = stage_with_metrics(
        written_df,
        "manifest",
        first=count_if(~is_commit_marker),
        last=count_if(is_commit_marker),
    )

    def commit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, n_bytes, modified in {
                tuple(row.values()) for row in batch.to_pylist()
            }:
                files.commit_file(
                    files.join(staging_dir, path),
                    files.join(out_dir, path),
                    n_bytes,
                    modified,
                )
            yield batch

    for phase_filter, n_files in (
        (~is_commit_marker, counts["first"]),
        (is_commit_marker, counts["last"]),
    ):
        if n_files:
            paths_df = manifest_df.where(phase_filter).select(
                "path", "n_bytes", "modified"
            )
            committed_df = paths_df.coalesce(
                math.ceil(n_files / _RENAMES_PER_TASK)
            ).mapInArrow(commit_partition, paths_df.schema)
            committed_df.write.format("noop").mode("append").save()
    return manifest_df


def _file_partition_id(n_tasks: int) -> Column:
    """Spread a target's files across partitions by layer and part offset. Hashing so few keys would often collide."""
    layer_position = array_position(lit(list(schema.LAYERS)), col("geom_layer"))
    base_partition = F.hash(*TARGET_KEY) + layer_position * (
        n_tasks // len(schema.LAYERS)
    )
    return pmod(base_partition + col("part"), lit(n_tasks)).cast("int")


def _map_sorted_groups(
    sorted_df: DataFrame, key_columns: list[str], func: Callable, result_schema: str
) -> DataFrame:
    """Apply ``func`` to each group of consecutive rows with the same key, and return the resulting rows."""
    output_schema = arrow_schema(result_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, group in groupby(rows, lambda row: [row[name] for name in key_columns]):
            yield pa.RecordBatch.from_pylist(func(list(group)), output_schema)

    return sorted_df.mapInArrow(map_partition, result_schema)


def _iter_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches into runs of rows with the same file and section, yielding ``(key, run)`` pairs."""
    for batch in filter(len, batches):
        keys = batch.select([*_FILE_KEY, "section"]).columns
        key_changed = np.any(
            [
                pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
                for key in keys
            ],
            axis=0,
        )
        bounds = [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)]
        for start, stop in zip(bounds, bounds[1:]):
            yield tuple(key[start].as_py() for key in keys), batch[start:stop]


def _attribute_schema(row_schema: pa.Schema, layer: str) -> pa.Schema:
    """Return a layer's attribute schema in file order: its tags plus its other columns present in ``row_schema``."""
    tag_types = dict.fromkeys(
        map(schema.tag_column, schema.layer_tags(layer)), pa.string()
    )
    types = tag_types | {field.name: field.type for field in row_schema}
    return pa.schema(
        (name, types[name]) for name in schema.layer_fields(layer) if name in types
    )


def _unpack_attributes(rows: pa.StructArray, output_schema: pa.Schema) -> pa.Table:
    row_columns = {field.name for field in rows.type}
    tag_schema = pa.schema(
        field for field in output_schema if field.name not in row_columns
    )
    parse_options = json.ParseOptions(tag_schema, unexpected_field_behavior="ignore")
    json_lines = "\n".join(
        rows.field("packed_tags").to_numpy(zero_copy_only=False)
    ).encode()
    tags = json.read_json(
        pa.BufferReader(json_lines),
        json.ReadOptions(False, len(json_lines) + 1),
        parse_options,
    )
    return pa.table(
        [
            rows.field(name) if name in row_columns else tags[name]
            for name in output_schema.names
        ],
        output_schema,
    )


def _store_runs(
    row_schema: pa.Schema,
    scratch_dir: str,
    index_schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a sorted partition as Arrow IPC with unpacked attributes, and index each run's first key and offset."""
    path = files.join(scratch_dir, files.unique_name("runs"))
    index_rows = []
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    with files.create_file(path) as stream:
        for (_, _, layer, _, section), run in _iter_runs(batches):
            if section == _ROWS:
                table = _unpack_attributes(
                    run["row"], _attribute_schema(row_schema, layer)
                ).append_column("shape", run["shape"])
            else:
                table = pa.table({"shape": run["shape"]})
            index_rows.append(
                {name: run[name][0].as_py() for name in _SORT_COLUMNS}
                | {"path": path, "start": stream.tell()}
            )
            with pa.ipc.new_stream(stream, table.schema, options=options) as writer:
                writer.write_table(table)
    yield pa.RecordBatch.from_pylist(index_rows, index_schema)


def _build_layer_file(
    row_schema: pa.Schema,
    work_dir: str | None,
    index_rows: list[dict],
    name: str,
    create: Callable,
) -> LayerFile:
    """Build a ``LayerFile`` from a header and its stored runs. Runs are read lazily, one at a time."""
    header, *runs = index_rows
    if header["section"] != _HEADER:
        raise ValueError(f"{name} has features but is not among the targets")

    def read_section(section: int) -> Iterator[pa.Table]:
        for run in (run for run in runs if run["section"] == section):
            with files.open_file(run["path"]) as stream:
                stream.seek(run["start"])
                yield pa.ipc.open_stream(stream).read_all()

    return LayerFile(
        name,
        create,
        layer=header["geom_layer"],
        fields=_attribute_schema(row_schema, header["geom_layer"]),
        totals=header.get("totals"),
        shapes=(table["shape"].combine_chunks() for table in read_section(_SHAPES)),
        rows=(
            (table.drop_columns("shape"), table["shape"].combine_chunks())
            for table in read_section(_ROWS)
        ),
        work_dir=work_dir,
    )


def _file_name(header: dict, extension: str) -> str:
    part_suffix = (
        "" if header["part"] == 1 else f".{header['part']}-of-{header['n_parts']}"
    )
    return f"{header['geom_layer']}s{part_suffix}.{extension}"


def _manifest_row(
    header: dict, root: str, name: str, layer: str, n_features: int
) -> dict:
    path = posixpath.join(header["folder"], name)
    n_bytes, modified = files.stat_file(files.join(root, path))
    return dict(
        header,
        geom_layer=layer,
        path=path,
        n_features=n_features,
        n_bytes=n_bytes,
        modified=modified,
    )


def _write_members(
    file_format: Format,
    build_layer_file: Callable,
    scratch_dir: str,
    index_rows: list[dict],
) -> list[dict]:
    """Compress one layer file and its sidecar files into an intermediate ZIP archive."""
    header = index_rows[0]
    path = files.join(scratch_dir, files.unique_name("members"))
    with files.create_file(path) as stream, zipfile.ZipFile(
        stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as part_zip:

        def create(member_name: str, n_bytes: int):
            return part_zip.open(
                member_name, "w", force_zip64=n_bytes > zipfile.ZIP64_LIMIT // 2
            )

        name = f"{header['stem']}_{_file_name(header, file_format.extension)}"
        n_features = file_format.write(build_layer_file(index_rows, name, create))
    return [dict(header, path=path, n_features=n_features)]


def _merge_archive_members(
    file_format: Format, root: str, pieces: list[dict]
) -> list[dict]:
    """Merge a target's intermediate archives without recompressing, and write a single ZIP central directory."""
    first_piece = pieces[0]
    members = []
    feature_counts = dict.fromkeys(schema.LAYERS, 0)
    name = f"{first_piece['stem']}.{file_format.extension}.zip"
    with files.create_file(files.join(root, first_piece["folder"], name)) as stream:
        for piece in pieces:
            feature_counts[piece["geom_layer"]] += piece["n_features"]
            with files.open_file(piece["path"]) as source, zipfile.ZipFile(
                source
            ) as part_zip:
                for member in part_zip.infolist():
                    member.header_offset += stream.tell()
                    members.append(member)
                for offset in range(0, part_zip.start_dir, files.COPY_BUFFER_BYTES):
                    stream.write(
                        source.read_at(
                            min(files.COPY_BUFFER_BYTES, part_zip.start_dir - offset),
                            offset,
                        )
                    )
        with zipfile.ZipFile(stream, "w") as archive:
            archive.filelist += members
            archive.comment = first_piece["comment"].encode()
    return [
        _manifest_row(first_piece, root, name, layer, n_features)
        for layer, n_features in feature_counts.items()
    ]


def _write_unzipped(
    file_format: Format, build_layer_file: Callable, root: str, index_rows: list[dict]
) -> list[dict]:
    header, created_files = index_rows[0], []

    def create(name: str, _n_bytes: int):
        created_files.append(name)
        return files.create_file(files.join(root, header["folder"], name))

    n_features = file_format.write(
        build_layer_file(index_rows, _file_name(header, file_format.extension), create)
    )
    return [
        _manifest_row(header, root, name, header["geom_layer"], n_features)
        for name in created_files
    ]
