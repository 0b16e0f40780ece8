"""Operators for unioning, deduplicating and simplifying feature layers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    from_json,
    size,
    sort_array,
    struct,
    when,
)

from mapslice import schema
from mapslice.functions import geometry
from mapslice.functions.identity import fingerprint
from mapslice.functions.tags import packed_tags, tag_columns
from mapslice.functions.text import dataset_names, parse_metres, parse_population
from mapslice.runtime import hint_shuffle_join, stage, union_all


def stack_layers(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Union layers into one DataFrame, labelled by ``geom_layer``, filling missing columns with nulls.

    Most operators expect features in this form. Predicate pushdown and column pruning still apply to each layer's scan.
    """

    def align_schema(layer: str, df: DataFrame) -> DataFrame:
        columns = {
            name: f"CAST(NULL AS {dtype}) AS `{name}`"
            for name, dtype in schema.feature_fields().items()
        }
        columns.update({name: f"`{name}`" for name in df.columns})
        return df.selectExpr(
            f"'{schema.validate_choice(layer, schema.LAYERS, 'layer')}' AS geom_layer",
            *columns.values(),
        )

    return union_all(align_schema(layer, df) for layer, df in layers.items())


def filter_by_datasets(features: DataFrame, datasets) -> DataFrame:
    """Filter to ``datasets``, a comma-separated string or sequence of areas. ``None`` keeps all rows."""
    return (
        features
        if datasets is None
        else features.where(col("dataset").isin(dataset_names(datasets)))
    )


def drop_null_ids(features: DataFrame) -> DataFrame:
    """Drop rows with a null ``osm_id``. This is the only filter needed for an export without a boundary."""
    return features.where(col("osm_id").isNotNull())


def pack_tags(features: DataFrame) -> DataFrame:
    """Replace the standard tag columns with a single ``packed_tags`` column for downstream joins and shuffles."""
    if "packed_tags" in features.columns:
        return features
    standard_columns = set(map(schema.tag_column, schema.TAG_NAMES))
    columns = [name for name in tag_columns(features) if name in standard_columns]
    return features.withColumn("packed_tags", packed_tags(columns)).drop(*columns)


def unpack_tags(packed: DataFrame) -> DataFrame:
    """Restore the tag columns packed by :func:`pack_tags`. Only tags used downstream are parsed."""
    tags_schema = schema.ddl(
        {schema.tag_column(name): "string" for name in schema.TAG_NAMES}
    )
    parsed = packed.withColumn("packed_tags", from_json("packed_tags", tags_schema))
    return parsed.select("*", "packed_tags.*").drop("packed_tags")


def select_with_feature_key(features: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns``, ``geom`` and ``feature_key``, a fingerprint of every column except ``dataset``."""
    serialized = packed_tags(
        name for name in features.columns if name not in ("dataset", "geom")
    ).alias("_text")
    projected = features.select(*columns, "geom", serialized)
    return projected.withColumn("feature_key", fingerprint(["_text", "geom"])).drop(
        "_text"
    )


def union_datasets(features: DataFrame, key_columns: Sequence[str] = ()) -> DataFrame:
    """Merge overlapping datasets by dropping ``dataset`` and deduplicating. Differing versions are all kept.

    If given, ``key_columns`` must identify a row's entire content and are the only columns compared.
    """
    df = features.drop("dataset")
    return (
        df.repartition(*key_columns).dropDuplicates(list(key_columns))
        if key_columns
        else df.distinct()
    )


def distinct_features(features: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``columns`` for each row of :func:`union_datasets`, shuffling only those columns and a fingerprint."""
    return (
        select_with_feature_key(features, *columns)
        .drop("geom")
        .distinct()
        .drop("feature_key")
    )


def feature_sources(features: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``columns`` for each distinct feature, with its row count (``n_rows``) and source ``datasets``."""
    projected = select_with_feature_key(features, "dataset", *columns).drop("geom")
    return (
        projected.groupBy(projected.columns[1:])
        .agg(
            count("*").alias("n_rows"),
            array_join(sort_array(collect_set("dataset")), ",").alias("datasets"),
        )
        .drop("feature_key")
    )


def find_dataset_conflicts(features: DataFrame) -> DataFrame:
    """Find ids whose sets of tag rows or geometries differ between the datasets that contain them.

    The sets are equal if and only if every variant occurs in every dataset, so comparing distinct counts is enough
    and the sets never need to be collected.
    """
    packed = drop_null_ids(features).withColumn(
        "tags", packed_tags(tag_columns(features))
    )
    variants = packed.select(
        "geom_layer",
        "osm_id",
        "dataset",
        fingerprint(["tags"]).alias("tags"),
        fingerprint(["geom"]).alias("shape"),
        struct("z_order", "way_area").alias("measures"),
    )
    variants = stage(variants.distinct(), "variants")
    # Few ids have more than one row, and only those need the expensive distinct counts.
    duplicate_ids = (
        variants.groupBy("geom_layer", "osm_id")
        .agg(expr("count(*) > 1 AS is_shared"))
        .where("is_shared")
    )
    n_datasets = count_distinct("dataset")

    def has_conflict(column: str) -> Column:
        return count_distinct("dataset", column) != n_datasets * count_distinct(column)

    return (
        variants.join(
            hint_shuffle_join(duplicate_ids), ["geom_layer", "osm_id"], "left_semi"
        )
        .groupBy("geom_layer", "osm_id")
        .agg(
            n_datasets.cast("int").alias("n_datasets"),
            count_distinct("tags", "shape", "measures").cast("int").alias("n_variants"),
            has_conflict("tags").alias("tags_differ"),
            has_conflict("shape").alias("geometry_differs"),
        )
        .where("tags_differ OR geometry_differs")
    )


def combine_layers(features: DataFrame) -> DataFrame:
    """Deduplicate the features of all layers and convert each geometry to a collection of single-part geometries."""
    return union_datasets(features).withColumn("geom", geometry.as_collection())


def tag_to_boolean(tag: str, keep_nulls: bool) -> Column:
    """Convert a tag to a boolean that is false only for ``no``. A missing tag is true, or null with ``keep_nulls``."""
    return col(tag) != "no" if keep_nulls else ~col(tag).eqNullSafe("no")


def simplify_tag_columns(features: DataFrame, keep_nulls: bool = False) -> DataFrame:
    """Drop the always-empty ``poi`` and convert ``culvert``, ``lock``, ``intermittent`` and ``toll`` to booleans."""
    return features.drop("poi").withColumns(
        {
            "culvert": when(col("culvert") == "yes", True),
            "lock": when(col("lock").isin("yes", "no"), col("lock") == "yes"),
            "intermittent": tag_to_boolean("intermittent", keep_nulls),
            "toll": tag_to_boolean("toll", keep_nulls),
        }
    )


def clean_numeric_tags(features: DataFrame) -> DataFrame:
    """Return one row per non-null ``population``, ``width`` or ``ele``, with its parsed value (null if unparseable)."""
    raw = col("raw_value")
    parsed = when(col("tag_key") == "population", parse_population(raw)).otherwise(
        parse_metres(raw)
    )
    return (
        features.where(coalesce("population", "width", "ele").isNotNull())
        .unpivot(
            ["dataset", "geom_layer", "osm_id"],
            ["population", "width", "ele"],
            "tag_key",
            "raw_value",
        )
        .where(raw.isNotNull())
        .withColumn("clean_value", parsed)
    )


def describe_features(features: DataFrame, *leading_columns: Column) -> DataFrame:
    """Return a flat summary row per feature: ``leading_columns``, layer, id, name, tag count and vertex count."""
    name = col("tags")["name"].alias("name")
    n_tags = size("tags").alias("n_tags")
    return (
        pack_tags(features)
        .withColumn("tags", from_json("packed_tags", "map<string,string>"))
        .select(
            *leading_columns,
            "geom_layer",
            "osm_id",
            name,
            n_tags,
            geometry.n_vertices(),
        )
    )
