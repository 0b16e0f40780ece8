"""Queries that export area extracts and full layers as GIS files."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, trim, when

from mapslice import files, schema
from mapslice.functions import geometry
from mapslice.functions.tags import n_tags
from mapslice.jobs.export import ExportOptions, export_all_areas, export_area
from mapslice.jobs.refresh import refresh_archives
from mapslice.jobs.sync import sync_mirror
from mapslice.operators import layers, spatial_join, tag_filter
from mapslice.operators.area_index import AreaIndex
from mapslice.operators.boundaries import select_boundaries
from mapslice.plans import inputs, query
from mapslice.runtime import literal_table, new_output_path, stage, staging_path
from mapslice.sinks import gis
from mapslice.sinks.tables import write_table
from mapslice.sources import tagsets
from mapslice.sources.gis import read_layers
from mapslice.sources.tables import read_features, read_table

log = logging.getLogger(__name__)

_SUMMARY = "archive string, geom_layer string, file_name string, n_features bigint, n_ids bigint, n_vertices bigint"


def _export(
    spark: SparkSession, data_dir: str, *area: str, stem: str, **options
) -> gis.WriteResult:
    features = read_features(spark, data_dir)
    boundaries = inputs.boundaries(spark, data_dir)
    out_dir = new_output_path(spark, "export")
    return export_area(
        features, boundaries, out_dir, stem, *area, options=ExportOptions(**options)
    )


def _describe_written_features(write_result: gis.WriteResult) -> DataFrame:
    return layers.describe_features(write_result.packed)


def _export_all(spark: SparkSession, data_dir: str, level: str, **options) -> DataFrame:
    features = read_features(spark, data_dir)
    boundaries = inputs.boundaries(spark, data_dir)
    out_dir = new_output_path(spark, "export")
    return export_all_areas(
        features, boundaries, out_dir, level, ExportOptions(**options)
    ).summary()


def _write_tagset_file(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Write a user tagset to a JSON file for exports. Return the path, or ``None`` if it is missing or invalid."""
    body = tagsets.tagset_bodies(
        read_table(spark, data_dir, "tagsets").where(col("tagset") == name)
    ).get(name, "")
    path = files.join(staging_path(spark, "tagset"), f"{name}.json")
    files.write_bytes(path, body.encode())
    try:
        tagsets.read_tagset(path)
    except tagsets.InvalidTagset as error:
        log.warning("nothing is exported: %s", error)
        return None
    return path


@query
def export_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one country as zipped SpatiaLite files and list the exported features."""
    return _describe_written_features(
        _export(spark, data_dir, "country", inputs.COUNTRY, stem="olm-darra")
    )


@query
def export_buffered_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one country with a 0.25-degree buffer and list the exported features."""
    return _describe_written_features(
        _export(
            spark,
            data_dir,
            "country",
            inputs.COUNTRY,
            stem="olm-darra-and-margin",
            radius=0.25,
        )
    )


@query
def export_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one province of a country as zipped shapefiles and list the exported features."""
    area = "province", inputs.PROVINCE, inputs.COUNTRY
    return _describe_written_features(
        _export(spark, data_dir, *area, stem="high-marches", file_format="shp")
    )


@query
def export_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a region whose boundary is a collection of overlapping and stray geometries, and list its features."""
    return _describe_written_features(
        _export(spark, data_dir, "region", inputs.REGION, stem="lakes-and-uplands")
    )


@query
def export_whole_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export two full datasets filtered by the ``rural_water`` tagset and list the exported features."""
    tagset_path = _write_tagset_file(spark, data_dir, "rural_water")
    if tagset_path is None:
        return layers.describe_features(
            read_features(spark, data_dir).where(lit(False))
        )
    options = {
        "datasets": "velmara,east-orvanta",
        "tagset": tagset_path,
        "file_format": "spatialite",
    }
    return _describe_written_features(
        _export(spark, data_dir, "all", stem="rural-water", **options)
    )


@query
def export_main_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one country's main roads and flag those that also match under the stricter default options."""
    main_roads = tagsets.preset("mainroads")
    options = {"tagset": main_roads, "matching": tag_filter.ROAD_MATCH_OPTIONS}
    return _export(
        spark, data_dir, "country", inputs.COUNTRY, stem="main-roads", **options
    ).features.select(
        "geom_layer",
        "osm_id",
        "highway",
        "name",
        "surface",
        geometry.n_vertices(),
        tag_filter.matches_tagset(main_roads).alias("kept_by_default"),
    )


@query
def batch_export_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every country as zipped SpatiaLite files and return per-file statistics."""
    return _export_all(spark, data_dir, "country")


@query
def batch_export_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every province as zipped shapefiles in its country's directory and return per-file statistics."""
    return _export_all(spark, data_dir, "province", file_format="shp")


@query
def batch_export_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every region filtered by the ``farm_land`` tagset and return per-file statistics."""
    tagset_path = _write_tagset_file(spark, data_dir, "farm_land")
    return (
        _export_all(spark, data_dir, "region", tagset=tagset_path)
        if tagset_path
        else literal_table(spark, [], _SUMMARY)
    )


@query
def sync_and_export_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all downloaded areas to a mirror, export every country from it, and list each archive's features."""
    mirror, landing, pages = inputs.downloads(spark, data_dir)
    sync_mirror(mirror, landing, pages)
    boundaries = inputs.boundaries(spark, data_dir)
    batch = export_all_areas(
        mirror.features(), boundaries, new_output_path(spark, "export"), "country"
    )
    return layers.describe_features(
        batch.written.packed, gis.archive_path(batch.extension)
    )


@query
def refresh_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every province, apply pending changes, refresh the archives, and report additions and removals in each."""
    mirror = inputs.create_mirror(spark, data_dir, every_dataset=True)
    provinces = inputs.boundaries(spark, data_dir)
    refresh_args = (
        new_output_path(spark, "export"),
        new_output_path(spark, "ledger"),
        "province",
        ExportOptions(file_format="shp"),
    )
    refresh_archives(mirror.features(), provinces, *refresh_args)
    mirror.catch_up(read_table(spark, data_dir, "map_changes"))
    return refresh_archives(mirror.features(), provinces, *refresh_args)


@query
def export_combined_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features intersecting one province, including touching polygons, to a single table and list them."""
    province = select_boundaries(
        inputs.boundaries(spark, data_dir), "province", inputs.PROVINCE, inputs.COUNTRY
    )
    index = AreaIndex.build(province)
    intersecting = spatial_join.join_areas(
        layers.pack_tags(read_features(spark, data_dir)), index, keep_touching=True
    )
    combined = layers.unpack_tags(
        stage(layers.combine_layers(intersecting.drop(index.key)), "combined")
    )
    columns = [f"`{name}`" for name in schema.feature_fields() if name != "dataset"]
    write_table(combined.selectExpr(*columns), new_output_path(spark, "combined"))
    return combined.selectExpr(
        *(
            "geom_layer",
            "osm_id",
            "name",
            "capital",
            "ele",
            "tracktype",
            "z_order",
            "way_area",
        ),
        "size(geom) AS n_members",
        "size(flatten(flatten(flatten(geom.pieces)))) AS n_vertices",
    )


def _round_trip_layers(
    spark: SparkSession, data_dir: str, file_format: str, columns=None
) -> DataFrame:
    out_dir = new_output_path(spark, "layers")
    write_result = gis.write_layers(
        read_features(spark, data_dir), out_dir, file_format
    )
    return read_layers(write_result.manifest, out_dir, columns)


def _aggregate_by_id(
    records: DataFrame, counts: dict[str, Column], name_col: Column
) -> DataFrame:
    extent = geometry.extent()
    return records.groupBy("dataset", "geom_layer", "osm_id").agg(
        F.count("*").alias("n_records"),
        *(F.sum(count).alias(name) for name, count in counts.items()),
        *(
            (F.min if name.endswith("min") else F.max)(bound).alias(name)
            for name, bound in extent.items()
        ),
        F.max(name_col).alias("max_name"),
    )


@query
def write_shapefiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every dataset's layers as shapefiles, read them back, and aggregate the records by ID."""
    n_rings = size(geometry.rings())
    counts = {
        "n_rings": when(col("geom_layer") == "point", 0).otherwise(n_rings),
        "n_holes": n_rings - size("geom.pieces"),
        "n_vertices": geometry.n_vertices(),
    }
    return _aggregate_by_id(
        _round_trip_layers(spark, data_dir, "shp", ["osm_id", "name"]),
        counts,
        trim("name"),
    )


@query
def write_spatialite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every dataset's layers as SpatiaLite files, read them back, and aggregate the records by ID."""
    records = _round_trip_layers(spark, data_dir, "sqlite")
    counts = {
        "n_pieces": size("geom.pieces"),
        "n_vertices": geometry.n_vertices(),
        "n_tags": n_tags(records),
    }
    return _aggregate_by_id(records, counts, col("name"))
