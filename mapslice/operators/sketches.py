"""Approximate statistics from mergeable sketches. Each task shuffles a few kilobytes regardless of input size."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from mapslice import schema
from mapslice.functions.tags import tag_columns
from mapslice.operators.elements import Elements
from mapslice.operators.profile import (
    TAG_GROUP_COLUMNS,
    build_header_table,
    unpivot_tags,
)
from mapslice.runtime import union_all

# Tags used to classify a polygon, in priority order.
POLYGON_KINDS = ("building", "boundary", "landuse", "natural", "leisure", "amenity")


def tag_cardinality(
    layers: Mapping[str, DataFrame], precision_bits: int = 15
) -> DataFrame:
    """Return each tag column's exact non-null count and HyperLogLog distinct count (about 0.6% error by default)."""

    def aggregate_layer(layer: str, df: DataFrame) -> DataFrame:
        columns = tag_columns(df)
        # Values are hashed first because the sketch would skip the empty string.
        sketch = hll_sketch_agg(xxhash64("tag_value"), precision_bits)
        grouped = unpivot_tags(
            df.withColumn("geom_layer", lit(layer)), columns
        ).groupBy(TAG_GROUP_COLUMNS)
        return grouped.agg(
            count("*").alias("n_filled"),
            hll_sketch_estimate(sketch).alias("approx_values"),
        )

    stats = union_all(aggregate_layer(layer, df) for layer, df in layers.items())
    headers = {
        layer: list(map(schema.tag_name, tag_columns(df)))
        for layer, df in layers.items()
    }
    return (
        build_header_table(stats, headers)
        .select(TAG_GROUP_COLUMNS)
        .join(stats, TAG_GROUP_COLUMNS, "left")
        .fillna(0)
    )


def frequent_raw_tags(
    elements: Elements, min_support: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find ``key=value`` pairs that make up at least ``min_support`` of an element type's tags, within ``tolerance``.

    The frequent-items sketch has an error of at most 3.5 / size, and is sized to keep that below half the tolerance.
    The long tail of names and addresses is never shuffled.
    """
    threshold = min_support - tolerance / 2
    top_k = expr(
        f"approx_top_k(pair, {int(1 / (min_support - tolerance)) + 1}, {int(8 / tolerance)})"
    )
    return (
        elements.stacked()
        .selectExpr("element_type", "explode(tags)")
        .selectExpr("element_type", "concat(length(key), ':', key, value) AS pair")
        .groupBy("element_type")
        .agg(top_k.alias("top"), count("*").alias("n_total"))
        .selectExpr("element_type", "n_total", "inline(top) AS (pair, approx_count)")
        .where(col("approx_count") >= col("n_total") * threshold)
        .selectExpr(
            "*",
            "int(substring_index(pair, ':', 1)) AS width",
            "substring(pair, instr(pair, ':') + 1) AS text",
        )
        .selectExpr(
            "element_type",
            "substring(text, 1, width) AS tag_key",
            "substring(text, width + 1) AS tag_value",
            "approx_count",
            "n_total",
        )
    )


def area_quantiles(polygons: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p10, p50 and p99 of ``way_area`` per polygon kind, with a relative rank error of ``1 / accuracy``."""
    kind = coalesce(
        *(when(col(name).isNotNull(), name) for name in POLYGON_KINDS), lit("other")
    )
    return (
        polygons.where("way_area IS NOT NULL")
        .groupBy(kind.alias("polygon_kind"))
        .agg(
            count("*").alias("n_rows"),
            percentile_approx("way_area", [0.1, 0.5, 0.99], accuracy).alias("at"),
        )
        .selectExpr(
            "polygon_kind", "n_rows", "at[0] AS p10", "at[1] AS p50", "at[2] AS p99"
        )
    )
