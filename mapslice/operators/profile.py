"""Tag value frequency profiles for feature layers. Each profile scans once and pre-aggregates before shuffling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    first,
    get,
    row_number,
    sort_array,
    struct,
    transform,
    translate,
)

from mapslice import schema
from mapslice.functions.arrays import string_array
from mapslice.functions.tags import packed_tags, tag_columns, tag_entries
from mapslice.functions.text import folded
from mapslice.operators.layers import distinct_features, drop_null_ids
from mapslice.operators.ranking import number_rows
from mapslice.runtime import literal_table, hint_shuffle_join, stage

TAG_GROUP_COLUMNS = ["geom_layer", "tag_key"]
VALUE_GROUP_COLUMNS = [*TAG_GROUP_COLUMNS, "tag_value"]
SCOPES = {"dataset": "n_best", "total": "n_total"}

Headers = Mapping[str, Sequence[str]]


def profiled_columns(features: DataFrame) -> list[str]:
    return [
        name
        for name in tag_columns(features)
        if schema.tag_name(name) not in schema.UNPROFILED_TAGS
    ]


def profile_headers(layers: Mapping[str, DataFrame]) -> Headers:
    """Return the names of each layer's profiled tags, in column order."""
    return {
        layer: list(map(schema.tag_name, profiled_columns(df)))
        for layer, df in layers.items()
    }


def build_header_table(df: DataFrame, headers: Headers) -> DataFrame:
    rows = [
        (layer, name, column_no)
        for layer, names in headers.items()
        for column_no, name in enumerate(names, 1)
    ]
    return literal_table(
        df.sparkSession, rows, "geom_layer string, tag_key string, column_no int"
    )


def unpivot_tags(
    features: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot to one row per feature and non-null tag, leaving values unchanged. Defaults to the profiled columns."""
    columns = profiled_columns(features) if columns is None else columns
    values = ", ".join(f"`{name}`" for name in columns)
    key = get(string_array(map(schema.tag_name, columns)), "position").alias("tag_key")
    return (
        features.selectExpr(
            "dataset",
            "geom_layer",
            "osm_id",
            f"posexplode(array({values})) AS (position, tag_value)",
        )
        .where("tag_value IS NOT NULL")
        .select("dataset", "geom_layer", "osm_id", key, "tag_value")
    )


def distinct_tag_values(features: DataFrame) -> DataFrame:
    """Return the distinct ``key=value`` tags in each layer."""
    return (
        unpivot_tags(features)
        .selectExpr("geom_layer", "concat(tag_key, '=', tag_value) AS tag")
        .distinct()
    )


def tag_value_counts(features: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``n_rows`` (rows with a non-null id) and any ``extra_aggs`` per dataset, layer, tag and value."""
    return (
        unpivot_tags(features)
        .groupBy("dataset", *VALUE_GROUP_COLUMNS)
        .agg(count("osm_id").alias("n_rows"), *extra_aggs)
    )


def frequent_tag_values(
    features: DataFrame, threshold: int = 1, scope: str = "dataset"
) -> DataFrame:
    """Return values whose count reaches ``threshold`` in one ``dataset`` (``n_best``) or in ``total`` (``n_total``)."""
    return (
        tag_value_counts(features)
        .groupBy(VALUE_GROUP_COLUMNS)
        .agg(F.sum("n_rows").alias("n_total"), F.max("n_rows").alias("n_best"))
        .where(col(SCOPES[schema.validate_choice(scope, SCOPES, "scope")]) >= threshold)
    )


def profile_summary(
    features: DataFrame, headers: Headers, thresholds: Sequence[int]
) -> DataFrame:
    """Count the values of each tag that meet each threshold, with a ``*`` subtotal row per layer."""
    frequent_values = frequent_tag_values(features, min(thresholds)).select(
        *TAG_GROUP_COLUMNS, "n_best"
    )
    counts = [
        count_if(col("n_best") >= threshold).alias(f"values_{threshold}")
        for threshold in thresholds
    ]
    return (
        frequent_values.unionByName(
            build_header_table(features, headers).select(TAG_GROUP_COLUMNS),
            allowMissingColumns=True,
        )
        .groupingSets([TAG_GROUP_COLUMNS, ["geom_layer"]], *TAG_GROUP_COLUMNS)
        .agg(*counts)
        .fillna("*", ["tag_key"])
    )


def build_sheet_cells(values: DataFrame, headers: Headers) -> DataFrame:
    """Assign values to sheet cells, one column per tag, in code point order. An unused tag gets one cell in row 0."""
    numbered = number_rows(
        values.select(VALUE_GROUP_COLUMNS), TAG_GROUP_COLUMNS, ["tag_value"], "row_no"
    )
    return (
        build_header_table(values, headers)
        .join(
            numbered.select(TAG_GROUP_COLUMNS).distinct(),
            TAG_GROUP_COLUMNS,
            "left_anti",
        )
        .unionByName(
            numbered.join(build_header_table(values, headers), TAG_GROUP_COLUMNS),
            allowMissingColumns=True,
        )
        .selectExpr(
            *TAG_GROUP_COLUMNS,
            "column_no",
            "CAST(coalesce(row_no, 0) AS int) AS row_no",
            "tag_value",
        )
    )


def tag_value_matrix(cells: DataFrame, layer: str, headers: Headers) -> DataFrame:
    """Pivot one layer's sheet cells into a table where row ``row_no`` holds each tag's value of that rank."""
    layer_cells = cells.where((col("geom_layer") == layer) & (col("row_no") > 0))
    matrix = (
        layer_cells.groupBy("row_no")
        .pivot("tag_key", list(headers[layer]))
        .agg(first("tag_value"))
    )
    return matrix.toDF("row_no", *map(schema.tag_column, headers[layer]))


def most_frequent_value(value_column: str, count_column: str) -> Column:
    """Return an aggregate expression for the value with the highest count, breaking ties by the lowest value."""
    return F.min(struct(-col(count_column), value_column))[value_column]


def find_spelling_variants(features: DataFrame) -> DataFrame:
    """Find values of a tag that differ only in case or spacing, with the most frequent spelling as ``preferred``."""
    counts = (
        unpivot_tags(features)
        .groupBy("tag_key", "tag_value")
        .agg(count("*").alias("n_rows"))
    )
    counts = stage(
        counts.withColumn("folded", translate(folded("tag_value"), " ", "_")),
        "spellings",
    )
    groups = (
        counts.groupBy("tag_key", "folded")
        .agg(
            most_frequent_value("tag_value", "n_rows").alias("preferred"),
            count("*").alias("n_spellings"),
        )
        .where("n_spellings > 1")
    )
    return counts.join(hint_shuffle_join(groups), ["tag_key", "folded"]).select(
        "tag_key", "tag_value", "folded", "n_rows", "preferred"
    )


def frequent_tag_pairs(
    features: DataFrame, min_count: int = 2, support_denominator: int = 1000
) -> DataFrame:
    """Find frequently co-occurring pairs of ``key=value`` tags and compute their lift.

    A pair must occur on at least ``min_count`` distinct features, with support of at least ``1 / support_denominator``.
    Features with identical tags are aggregated first, and pairs are generated only within each small tag set.
    """
    items = sort_array(
        transform(
            tag_entries("tags"), lambda tag: concat_ws("=", tag.tag_key, tag.tag_value)
        )
    )
    itemsets = stage(
        distinct_features(
            drop_null_ids(features),
            "geom_layer",
            packed_tags(profiled_columns(features)).alias("tags"),
        )
        .groupBy("geom_layer", "tags")
        .agg(count("*").alias("n"))
        .select("geom_layer", "n", items.alias("items")),
        "baskets",
    )
    totals = itemsets.groupBy("geom_layer").agg(F.sum("n").alias("n_features"))
    exploded = itemsets.selectExpr("*", "posexplode(items) AS (position, tag_a)")
    tag_counts = (
        exploded.groupBy("geom_layer", "tag_a")
        .agg(F.sum("n").alias("n_a"))
        .where(col("n_a") >= min_count)
    )
    return (
        exploded.selectExpr(
            "geom_layer",
            "n",
            "tag_a",
            "explode(slice(items, position + 2, size(items))) AS tag_b",
        )
        .groupBy("geom_layer", "tag_a", "tag_b")
        .agg(F.sum("n").alias("n_both"))
        .join(totals, "geom_layer")
        .where(
            (col("n_both") >= min_count)
            & (col("n_both") * support_denominator >= col("n_features"))
        )
        .join(tag_counts, ["geom_layer", "tag_a"])
        .join(tag_counts.toDF("geom_layer", "tag_b", "n_b"), ["geom_layer", "tag_b"])
        .withColumn("lift", expr("double(n_both) * n_features / (double(n_a) * n_b)"))
        .select("geom_layer", "tag_a", "tag_b", "n_both", "n_a", "n_b", "lift")
    )


def top_values(
    counts: DataFrame, group_columns: Sequence[str], count_column: str, limit: int
) -> DataFrame:
    """Return the ``limit`` most frequent tag values per group, with their ``tag_rank``.

    Each task shuffles only its local top values.
    """
    rank = row_number().over(
        Window.partitionBy(*group_columns).orderBy(
            desc(count_column), "tag_key", "tag_value"
        )
    )
    return counts.withColumn("tag_rank", rank).where(col("tag_rank") <= limit)
