"""Export one named area, or every area at a level, as zipped GIS files."""

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
)

from mapslice import schema
from mapslice.functions import geometry
from mapslice.operators import layers, spatial_join, tag_filter
from mapslice.operators import boundaries as naming
from mapslice.operators.area_index import AreaIndex, check_radius
from mapslice.runtime import broadcast_keys_if_small, stage_with_metrics
from mapslice.sinks import gis
from mapslice.sources.tagsets import Tagset, load_tagset

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportOptions:
    """Export configuration. Invalid options are rejected before any work starts.

    datasets: a comma-separated string or a sequence of areas; defaults to all datasets.
    file_format: ``sqlite``, ``spatialite`` or ``shp``.
    radius, unit: the buffer distance around the boundary, in ``degrees`` or ``metres``.
    tagset: a preset name, a JSON file path, or a parsed tagset.
    matching: how the tagset's rules are combined.
    cell_size: see :meth:`mapslice.operators.area_index.AreaIndex.build`.
    """

    datasets: str | list[str] | None = None
    file_format: str | gis.Format = "sqlite"
    radius: float = 0.0
    unit: str = "degrees"
    tagset: Tagset | str | None = None
    matching: tag_filter.MatchOptions = tag_filter.DEFAULT_MATCH_OPTIONS
    cell_size: float | None = None

    def __post_init__(self):
        gis.resolve_format(self.file_format)
        check_radius(self.radius, self.unit)


def _filter_candidates(features: DataFrame, options: ExportOptions) -> DataFrame:
    """Filter features by dataset and tagset, then pack their tags."""
    df = layers.filter_by_datasets(features, options.datasets).drop("dataset")
    if options.tagset is not None:
        df = tag_filter.filter_by_tagset(
            df, load_tagset(options.tagset), options.matching
        )
    return layers.pack_tags(df)


def _assign_to_extracts(
    features: DataFrame,
    areas: DataFrame,
    options: ExportOptions,
    add_key: Callable | None = None,
) -> DataFrame:
    """Spatially join candidate features to ``areas`` and deduplicate them per ``extract_id``."""
    index = AreaIndex.build(
        areas,
        "extract_id",
        radius=options.radius,
        unit=options.unit,
        cell_size=options.cell_size,
    )
    if index.is_empty:
        log.warning("no boundary with an area matches, so the export is empty")
    df = _filter_candidates(
        spatial_join.filter_by_bounds(features, index).drop("bbox"), options
    )
    df = spatial_join.join_areas_allow_invalid(df, index)
    return (
        layers.union_datasets(add_key(df), ["feature", "extract_id"])
        if add_key
        else layers.union_datasets(df)
    )


def extract_area(
    features: DataFrame,
    boundaries: DataFrame | None,
    level: str,
    name: str | None = None,
    country: str | None = None,
    options: ExportOptions = ExportOptions(),
) -> DataFrame:
    """Return distinct, unclipped features for the boundaries matching ``name``. Level ``all`` needs no boundaries."""
    return layers.unpack_tags(
        _extract_packed_area(features, boundaries, level, name, country, options)
    )


def _extract_packed_area(
    features,
    boundaries,
    level: str,
    name: str | None,
    country: str | None,
    options: ExportOptions,
):
    if schema.validate_choice(level, (*schema.LEVELS, "all"), "level") == "all":
        return layers.union_datasets(
            layers.drop_null_ids(_filter_candidates(features, options)).drop("bbox")
        )
    if name is None:
        raise ValueError(f"which {level}? A name is needed")
    areas = naming.select_boundaries(boundaries, level, name, country).withColumn(
        "extract_id", lit(0)
    )
    return _assign_to_extracts(features, areas, options).drop("extract_id")


def export_area(
    features: DataFrame,
    boundaries: DataFrame | None,
    out_dir: str,
    stem: str,
    level: str,
    name: str | None = None,
    country: str | None = None,
    options: ExportOptions = ExportOptions(),
) -> gis.WriteResult:
    """Write the result of :func:`extract_area` to ``<stem>.<format>.zip``.

    If ``country`` is given, a province is written to that country's subdirectory.
    A failed run leaves no archive, and a rerun overwrites the existing one.
    """
    subdir = country.lower() if level == "province" and country else ""
    if not stem or re.search(r"[/\\]", stem + subdir) or subdir in (".", ".."):
        raise ValueError(
            f"{stem!r} in the folder {subdir!r} is no usable name for an archive"
        )
    target_cols = {"folder": lit(subdir), "stem": lit(stem)}
    df = _extract_packed_area(
        features, boundaries, level, name, country, options
    ).withColumns(target_cols)
    targets = features.sparkSession.range(1, numPartitions=1).withColumns(target_cols)
    return gis.write_archives(df, targets, out_dir, options.file_format)


@dataclass(frozen=True)
class BatchExport:
    """Result of a batch export. ``extracts`` lists all areas, including those marked as ``refused``."""

    written: gis.WriteResult
    extracts: DataFrame
    extension: str

    def summary(self) -> DataFrame:
        """Return the file name and the feature, distinct id and vertex counts for each archive and layer."""
        file_key = [*gis.TARGET_KEY, "geom_layer"]
        all_files = self.extracts.where("NOT refused").withColumn(
            "geom_layer", explode(lit(list(schema.LAYERS)))
        )
        return (
            self.written.packed.select(*file_key, "osm_id", geometry.n_vertices())
            .unionByName(all_files.select(file_key), allowMissingColumns=True)
            .groupBy(
                gis.archive_path(self.extension),
                "geom_layer",
                expr(
                    f"concat(stem, '_', geom_layer, 's.{self.extension}') AS file_name"
                ),
            )
            .agg(
                count("n_vertices").alias("n_features"),
                count_distinct("osm_id").alias("n_ids"),
                expr("coalesce(sum(n_vertices), 0) AS n_vertices"),
            )
        )


def extract_all_areas(
    features: DataFrame,
    boundaries: DataFrame,
    level: str,
    options: ExportOptions = ExportOptions(),
    add_key: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the named areas at a level and the packed features per ``(folder, stem)``, using one spatial join.

    Boundaries whose names differ only in case are merged into one area. Areas whose file names would collide are
    logged, marked as ``refused`` and assigned no features. The optional ``add_key`` callback adds a ``feature`` column
    to the packed rows, which is then used as the deduplication key.
    """
    areas = naming.select_boundaries(boundaries, level)
    extracts, metrics = stage_with_metrics(
        naming.list_extracts(areas).withColumn("folder", col("area_country")),
        "extracts",
        n_extracts=count("*"),
        n_refused=count_if("refused"),
    )
    if metrics["n_refused"]:
        for row in extracts.where("refused").toLocalIterator():
            log.warning(
                "%s %r is not exported: %r is no name of its own",
                level,
                row.area_name,
                row.stem,
            )
    valid_extracts = broadcast_keys_if_small(
        extracts.where("NOT refused"), metrics["n_extracts"]
    )
    extract_boundaries = naming.with_extract_key(areas).join(
        valid_extracts, naming.EXTRACT_KEY
    )
    df = _assign_to_extracts(features, extract_boundaries, options, add_key)
    return extracts, df.join(
        valid_extracts.select("extract_id", *gis.TARGET_KEY), "extract_id"
    ).drop("extract_id")


def export_all_areas(
    features: DataFrame,
    boundaries: DataFrame,
    out_dir: str,
    level: str,
    options: ExportOptions = ExportOptions(),
) -> BatchExport:
    """Write an archive for each valid area returned by :func:`extract_all_areas`."""
    extracts, packed_features = extract_all_areas(features, boundaries, level, options)
    write_result = gis.write_archives(
        packed_features, extracts.where("NOT refused"), out_dir, options.file_format
    )
    return BatchExport(
        write_result, extracts, gis.resolve_format(options.file_format).extension
    )
