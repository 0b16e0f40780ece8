"""Queries that profile tag keys and values."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from mapslice import schema
from mapslice.jobs import profile as profile_job
from mapslice.operators import element_profile, profile, sketches, surface
from mapslice.operators.layers import stack_layers
from mapslice.plans import query
from mapslice.runtime import new_output_path, stage
from mapslice.sources.tables import (
    discover_layers,
    read_elements,
    read_features,
    read_layer,
)

log = logging.getLogger(__name__)

THRESHOLD = 10


def _read_all_layers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {layer: read_layer(spark, data_dir, layer) for layer in schema.LAYERS}


@query
def profile_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sheet per layer of values with at least ``THRESHOLD`` occurrences in any dataset, and list the cells."""
    return profile_job.profile_tags(
        discover_layers(spark, data_dir),
        new_output_path(spark, "profile"),
        threshold=THRESHOLD,
    )


@query
def tag_value_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the line layer's profile to one column per tag, for use in Spark instead of a spreadsheet."""
    layers = {"line": read_layer(spark, data_dir, "line")}
    headers = profile.profile_headers(layers)
    cells = profile.build_sheet_cells(
        profile.frequent_tag_values(stack_layers(layers), THRESHOLD), headers
    )
    return profile.tag_value_matrix(cells, "line", headers)


@query
def unpivot_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the categorical tags of all features to long format."""
    return profile.unpivot_tags(read_features(spark, data_dir))


@query
def distinct_tag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct ``key=value`` pairs in each layer."""
    return profile.distinct_tag_values(read_features(spark, data_dir))


@query
def tag_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct IDs for each tag value, per dataset and layer."""
    return profile.tag_value_counts(
        read_features(spark, data_dir), count_distinct("osm_id").alias("n_ids")
    )


@query
def frequent_tag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values whose total count reaches ``THRESHOLD`` and flag those that reach it within a single dataset."""
    frequent = profile.frequent_tag_values(
        read_features(spark, data_dir), THRESHOLD, scope="total"
    )
    return frequent.withColumn("in_one_dataset", col("n_best") >= THRESHOLD)


@query
def tag_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each profile column at thresholds of 1, 10, 100 and 1000."""
    layers = _read_all_layers(spark, data_dir)
    return profile.profile_summary(
        stack_layers(layers), profile.profile_headers(layers), (1, 10, 100, 1000)
    )


@query
def tag_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of tag values and the most common spelling of each."""
    return profile.find_spelling_variants(read_features(spark, data_dir))


@query
def frequent_tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently co-occurring tag values and compute their lift."""
    return profile.frequent_tag_pairs(read_features(spark, data_dir))


@query
def dropped_tag_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tag keys that have no column in the schema and how much data is dropped for each."""
    return element_profile.dropped_tag_keys(read_elements(spark, data_dir))


@query
def edits_by_contributor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize element counts and edit times by last editor, to detect bulk imports and stale data."""
    return element_profile.edits_by_contributor(read_elements(spark, data_dir))


@query
def approx_tag_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tag's cardinality, to distinguish categorical tags from free text."""
    return sketches.tag_cardinality(_read_all_layers(spark, data_dir))


@query
def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the raw ``key=value`` pairs that account for at least 0.5% of all tags."""
    return sketches.frequent_raw_tags(read_elements(spark, data_dir))


@query
def approx_area_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate area quantiles for each polygon category."""
    return sketches.area_quantiles(read_layer(spark, data_dir, "polygon"))


@query
def predict_road_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each road is paved and log the mean squared error on the holdout set."""
    predictions = stage(
        surface.predict_surface(read_layer(spark, data_dir, "line")), "predictions"
    )
    log.info(
        "mean squared error %s on %d held-out roads",
        *surface.held_out_error(predictions)
    )
    return predictions
