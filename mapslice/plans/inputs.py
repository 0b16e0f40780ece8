"""Shared query inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower

from mapslice.jobs.mirror import Mirror, Progress, collect_datasets, read_progress
from mapslice.operators import changes
from mapslice.operators.area_index import AreaIndex
from mapslice.operators.boundaries import select_boundaries
from mapslice.runtime import new_output_path, staging_path
from mapslice.sources.boundaries import with_shapes
from mapslice.sources.landing import unpack_downloads
from mapslice.sources.tables import read_elements, read_table
from mapslice.sources.tagsets import Tagset, parse_tagsets

# Area names used by the single-area queries.
COUNTRY = "olm darra"
PROVINCE = "high marches"
REGION = "lakes & uplands"


def boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_shapes(read_table(spark, data_dir, "boundaries"))


def level_index(spark: SparkSession, data_dir: str, level: str, **options) -> AreaIndex:
    """Build a spatial index of all boundaries at ``level``, keyed by ``boundary_id``."""
    return AreaIndex.build(
        select_boundaries(boundaries(spark, data_dir), level), **options
    )


def country_name_index(spark: SparkSession, data_dir: str) -> AreaIndex:
    """Build a spatial index of named countries, grouping boundaries by lowercase ``country_name``."""
    countries = select_boundaries(boundaries(spark, data_dir), "country").where(
        "name IS NOT NULL"
    )
    return AreaIndex.build(
        countries.withColumn("country_name", lower("name")), "country_name"
    )


def valid_tagsets(spark: SparkSession, data_dir: str) -> list[Tagset]:
    return parse_tagsets(read_table(spark, data_dir, "tagsets"))[0]


def pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.pending(
        read_table(spark, data_dir, "map_changes"),
        read_table(spark, data_dir, "mirror_state"),
    )


def downloads(
    spark: SparkSession, data_dir: str
) -> tuple[Mirror, DataFrame, DataFrame]:
    """Stage all downloads and return an empty mirror, the landing directory listing, and the index pages."""
    landing = unpack_downloads(
        read_table(spark, data_dir, "landed_files"), staging_path(spark, "landing")
    )
    return (
        Mirror(spark, new_output_path(spark, "mirror")),
        landing,
        read_table(spark, data_dir, "feed_pages"),
    )


def create_mirror(
    spark: SparkSession, data_dir: str, every_dataset: bool = False
) -> Mirror:
    """Load the element tables into a new mirror, skipping datasets without a cursor unless ``every_dataset`` is set."""
    mirror = Mirror(spark, new_output_path(spark, "mirror"))
    elements = read_elements(spark, data_dir)
    if every_dataset:
        mirror.load(
            elements, get_progress_by_dataset(spark, data_dir, elements.stacked())
        )
    else:
        mirror.load(
            elements, read_progress(read_table(spark, data_dir, "mirror_state"))
        )
    return mirror


def get_progress_by_dataset(
    spark: SparkSession, data_dir: str, df: DataFrame
) -> dict[str, Progress]:
    """Return each mirror's replication progress, with an empty ``Progress`` for any other dataset in ``df``."""
    return dict.fromkeys(collect_datasets(df), Progress()) | read_progress(
        read_table(spark, data_dir, "mirror_state")
    )
