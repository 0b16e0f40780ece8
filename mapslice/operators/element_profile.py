"""Profile the raw elements: tags dropped on import, and edits by contributor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
)

from mapslice import schema
from mapslice.functions.arrays import size_or_zero
from mapslice.functions.text import is_in, utc_date
from mapslice.operators.assemble import has_layer_tag, layer_for_element_type
from mapslice.operators.elements import Elements
from mapslice.operators.profile import most_frequent_value
from mapslice.runtime import stage_with_metrics, union_all


def dropped_tag_keys(elements: Elements) -> DataFrame:
    """Profile each tag key that has no column: its id count, its values, and how many ids an import drops entirely."""

    def explode_dropped_tags(element_type: str, table: DataFrame) -> DataFrame:
        layer = layer_for_element_type(element_type)
        return table.select(
            lit(element_type).alias("element_type"),
            "id",
            (~has_layer_tag(layer)).alias("is_lost"),
            explode("tags").alias("tag_key", "tag_value"),
        ).where(~is_in("tag_key", schema.layer_tags(layer)))

    key = ["element_type", "tag_key"]
    dropped_tags = union_all(elements.each(explode_dropped_tags))
    element_counts = (
        dropped_tags.groupBy(*key, "id")
        .agg(F.max("is_lost").alias("is_lost"))
        .groupBy(key)
        .agg(
            count("*").alias("n_elements"), count_if("is_lost").alias("n_only_dropped")
        )
    )
    value_stats = (
        dropped_tags.groupBy(*key, "tag_value")
        .agg(count_distinct("id").alias("n_ids"))
        .groupBy(key)
        .agg(
            count("*").alias("n_values"),
            most_frequent_value("tag_value", "n_ids").alias("top_value"),
        )
    )
    return element_counts.join(value_stats, key).select(
        *key, "n_elements", "n_values", "n_only_dropped", "top_value"
    )


def edits_by_contributor(elements: Elements) -> DataFrame:
    """Return element counts, active days and element share per last editor, counting only each latest version."""
    latest_record = F.min(
        struct(
            -col("version"),
            "dataset",
            "uid",
            "edited_at",
            size_or_zero("tags").alias("n_tags"),
        )
    )
    editor_stats, metrics = stage_with_metrics(
        elements.stacked()
        .groupBy("element_type", "id")
        .agg(latest_record.alias("newest"))
        .select("element_type", "newest.uid", "newest.edited_at", "newest.n_tags")
        .groupBy("uid")
        .agg(
            *(
                count_if(col("element_type") == kind).alias(f"n_{kind}s")
                for kind in schema.ELEMENT_TYPES
            ),
            count_if(col("n_tags") > 0).alias("n_tagged"),
            F.min("edited_at").alias("first_edit"),
            F.max("edited_at").alias("last_edit"),
            count_distinct(utc_date("edited_at")).cast("int").alias("edit_days"),
            count("*").alias("n_elements"),
        ),
        "editors",
        total=F.sum("n_elements"),
    )
    share = col("n_elements") / (metrics["total"] or 1)
    return (
        editor_stats.where("uid IS NOT NULL")
        .withColumn("element_share", share)
        .drop("n_elements")
    )
