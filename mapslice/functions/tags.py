"""Column expressions for element tag maps, element member lists and feature tag columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    create_map,
    expr,
    from_json,
    lit,
    map_entries,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from mapslice import schema
from mapslice.functions.arrays import size_or_zero
from mapslice.functions.text import sql_string


def tag(key: str) -> Column:
    """Look up a key in the ``tags`` map, returning null if it is missing."""
    return try_element_at("tags", lit(key))


def has_any_tag(keys: Iterable[str]) -> Column:
    """Check whether the ``tags`` map contains any of the given keys. Never returns null."""
    keys_sql = ", ".join(map(sql_string, keys))
    return expr(
        f"coalesce(size(tags) > 0 AND arrays_overlap(map_keys(tags), array({keys_sql})), false)"
    )


def filter_tags(keys: Iterable[str]) -> Column:
    """Filter the ``tags`` map to the given keys."""
    return expr(
        f"map_filter(tags, (key, value) -> key IN ({', '.join(map(sql_string, keys))}))"
    )


def tag_text(tags: Column | str = "tags") -> Column:
    """Format a tag map as ``key=value`` pairs, sorted by key and separated by ``|``."""
    pairs = transform(
        sort_array(map_entries(tags)),
        lambda entry: concat_ws("=", entry.key, entry.value),
    )
    return concat_ws("|", pairs).alias("tag_text")


def ref_text() -> Column:
    """Format a way's ``nodes`` or a relation's ``members`` (``type:ref:role``) as an ordered, comma-separated list."""
    members = expr(
        "transform(members, member -> concat_ws(':', member.type, member.ref, nvl(member.role, '')))"
    )
    return concat_ws(",", col("nodes").cast("array<string>"), members).alias("ref_text")


def n_refs() -> Column:
    """Count an element's node or member references. Returns 0 for nodes."""
    return (size_or_zero("nodes") + size_or_zero("members")).alias("n_refs")


def n_tags(features: DataFrame) -> Column:
    """Count the non-null standard tag columns of each feature."""
    columns = set(features.columns)
    null_flags = ", ".join(
        f"`{name}` IS NULL"
        for name in map(schema.tag_column, schema.TAG_NAMES)
        if name in columns
    )
    return expr(f"size(array_remove(array({null_flags}), true))").alias("n_tags")


def tag_columns(features: DataFrame) -> list[str]:
    """Return the names of the DataFrame's tag columns, in schema order."""
    return [
        name
        for name, dtype in features.dtypes
        if dtype == "string" and name not in schema.NON_TAG_COLUMNS
    ]


def packed_tags(columns: Iterable[str]) -> Column:
    """Serialise the non-null tag columns to one JSON string. Tags are sparse, so this greatly reduces row size."""
    return expr(
        f"to_json(struct({', '.join(f'`{name}`' for name in columns)}), map('ignoreNullFields', 'true'))"
    )


def tag_entries(tags_json: Column | str) -> Column:
    """Parse the output of :func:`packed_tags` into an array of ``(tag_key, tag_value)`` structs."""
    column_key_pairs = [
        (schema.tag_column(name), name) for name in schema.TAG_NAMES if ":" in name
    ]
    column_to_key = create_map(
        *(lit(text) for pair in column_key_pairs for text in pair)
    )
    return transform(
        map_entries(from_json(tags_json, "map<string,string>")),
        lambda entry: struct(
            coalesce(column_to_key[entry.key], entry.key).alias("tag_key"),
            entry.value.alias("tag_value"),
        ),
    )
