"""Command-line interface: ``python -m mapslice <command>``."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from mapslice import plans, schema
from mapslice.functions.text import dataset_names
from mapslice.jobs import export, profile, sync
from mapslice.jobs.mirror import CLEANUP_INTERVAL, Mirror
from mapslice.operators.area_index import UNITS
from mapslice.operators.layers import stack_layers
from mapslice.operators.tag_filter import MatchOptions
from mapslice.runtime import build_session, tune_shuffle_partitions
from mapslice.sinks.gis import FORMATS
from mapslice.sources import boundaries, tables
from mapslice.sources.landing import scan_landing


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("mapslice").setLevel(
        logging.INFO if options.verbose else logging.WARNING
    )
    try:
        report = options.run(build_session(f"mapslice {options.command}"), options)
    except ValueError as error:
        parser.error(str(error))
    report.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="mapslice", description="Mirror, slice and profile map data with Spark."
    )
    parser.add_argument("-v", "--verbose", action="store_true")
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="how much of the report to print",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    sync_parser = add_command("sync", _run_sync)
    sync_parser.add_argument(
        "landing", help="the folder of downloaded snapshots and diffs"
    )
    sync_parser.add_argument("pages", help="the Parquet table of fetched index pages")
    sync_parser.add_argument("mirror", help="the folder of the mirror")
    sync_parser.add_argument("--areas", help="a comma list; all by default")
    sync_parser.add_argument(
        "--clean-interval",
        type=int,
        default=CLEANUP_INTERVAL,
        help="diffs between cleanups",
    )
    sync_parser.add_argument(
        "--repair-polygons",
        action="store_true",
        help="redraw outlines that cross themselves",
    )

    io_parser = argparse.ArgumentParser(add_help=False)
    source_group = io_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--mirror", help="read the layers of this mirror")
    source_group.add_argument(
        "--tables", help="read layer_points.parquet and so on from this folder"
    )
    io_parser.add_argument("--datasets", help="a comma list of areas; all by default")
    io_parser.add_argument("--out", required=True, help="the folder to write to")

    export_parser = add_command(
        "export", _run_export, io_parser, _build_export_parser()
    )
    export_parser.add_argument("level", choices=(*schema.LEVELS, "all"))
    export_parser.add_argument(
        "name", nargs="?", help="ignores case; %% and _ are wildcards"
    )
    export_parser.add_argument(
        "--stem", required=True, help="the archive's name without extensions"
    )
    export_parser.add_argument("--country", help="tells provinces of one name apart")
    add_command(
        "export-all", _run_export_all, io_parser, _build_export_parser()
    ).add_argument("level", choices=schema.LEVELS)
    add_command("profile", _run_profile, io_parser).add_argument(
        "--threshold", type=int, default=1
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=plans.catalog(), metavar="name", help="one of %(choices)s"
    )
    query_parser.add_argument("tables", help="the folder of input tables")
    return parser


def _build_export_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--boundaries",
        help="a Parquet table of outlines, of one level or with an area_level column",
    )
    parser.add_argument("--name-field", default="name")
    parser.add_argument(
        "--country-field", help="country by default, if there is such a column"
    )
    parser.add_argument(
        "--id-field", help="boundary_id by default; ids are derived if there are none"
    )
    parser.add_argument("--geometry-field", default="the_geom")
    parser.add_argument("--format", choices=FORMATS, default="sqlite")
    parser.add_argument(
        "--radius", type=float, default=0.0, help="a margin around the boundary"
    )
    parser.add_argument("--unit", choices=UNITS, default="degrees")
    parser.add_argument("--tagset", help="a preset's name or a JSON file")
    parser.add_argument(
        "--keep-nulls",
        action="store_true",
        help="a missing tag matches no exclusion by value",
    )
    parser.add_argument(
        "--exclusions-win", action="store_true", help="exclusions apply to every row"
    )
    parser.add_argument(
        "--ignore-no", action="store_true", help="tag=no does not count as presence"
    )
    return parser


def _load_layers(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, DataFrame]:
    tune_shuffle_partitions(spark, options.tables or options.mirror)
    if options.tables:
        return tables.discover_layers(spark, options.tables)
    return Mirror(spark, options.mirror).layers(
        dataset_names(options.datasets) if options.datasets else None
    )


def _build_export_kwargs(spark: SparkSession, options: argparse.Namespace) -> dict:
    boundaries_df = None
    if options.level != "all":
        if not options.boundaries:
            raise ValueError(f"exporting by {options.level} needs --boundaries")
        df = spark.read.parquet(options.boundaries)
        if "area_level" in df.columns:
            df = df.where(df["area_level"] == options.level)
        country_col = options.country_field or (
            "country" if "country" in df.columns else None
        )
        table = boundaries.BoundaryTable(
            df,
            options.name_field,
            country_col,
            options.id_field,
            options.geometry_field,
        )
        boundaries_df = boundaries.read_boundaries({options.level: table})
    match_options = MatchOptions(
        **{field.name: getattr(options, field.name) for field in fields(MatchOptions)}
    )
    return {
        "features": stack_layers(_load_layers(spark, options)),
        "boundaries": boundaries_df,
        "out_dir": options.out,
        "level": options.level,
        "options": export.ExportOptions(
            options.datasets,
            options.format,
            options.radius,
            options.unit,
            options.tagset,
            match_options,
        ),
    }


def _run_sync(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Import new areas from their snapshots and catch all areas up from their diffs."""
    mirror = Mirror(spark, options.mirror, repair_polygons=options.repair_polygons)
    pages = spark.read.schema(tables.SCHEMAS["feed_pages"]).parquet(options.pages)
    tune_shuffle_partitions(spark, options.landing)
    landing = scan_landing(spark, options.landing)
    result = sync.sync_mirror(
        mirror, landing, pages, options.areas, options.clean_interval
    )
    for directory in result.superseded:
        print(f"superseded: {directory}")
    return result.report


def _run_export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write one area as a zip archive of GIS files."""
    area_kwargs = {
        "stem": options.stem,
        "name": options.name,
        "country": options.country,
    }
    return export.export_area(
        **area_kwargs, **_build_export_kwargs(spark, options)
    ).manifest


def _run_export_all(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write an archive for every area of a level."""
    return export.export_all_areas(**_build_export_kwargs(spark, options)).summary()


def _run_profile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write a CSV sheet of each layer's frequent tag values."""
    cells = profile.profile_tags(
        _load_layers(spark, options), options.out, options.datasets, options.threshold
    )
    return cells.where("row_no > 0").groupBy("geom_layer").count()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made query."""
    tune_shuffle_partitions(spark, options.tables)
    return plans.catalog()[options.name](spark, options.tables)
