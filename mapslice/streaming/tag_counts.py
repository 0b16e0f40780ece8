"""Counts of the profiled tags on a mirror's elements, updated incrementally from the change feed."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from mapslice import schema
from mapslice.functions.tags import filter_tags
from mapslice.operators.changes import select_upserts
from mapslice.operators.elements import TYPED_KEY, Elements
from mapslice.runtime import stage_keys, union_all
from mapslice.store import Store, Table, build_patch
from mapslice.streaming import feed

_TAG_COUNT_KEY = ("dataset", "element_type", "tag_key", "tag_value")
_TABLES = {
    "element_tags": Table(
        {
            "dataset": "string",
            "element_type": "string",
            "id": "bigint",
            "tags": "map<string,string>",
        },
        tuple(TYPED_KEY),
        ("element_type", "id"),
    ),
    "tag_counts": Table(
        {**dict.fromkeys(_TAG_COUNT_KEY, "string"), "n_elements": "bigint"},
        _TAG_COUNT_KEY,
        _TAG_COUNT_KEY[1:],
    ),
}


class TagCounts:
    """Tag counts stored under ``root``, along with the per-element tags they were computed from.

    Each batch decrements the counts for the affected elements' stored tags and increments them for their new tags.
    Both tables are committed atomically, so replaying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, root, _TABLES)

    def counts(self) -> DataFrame:
        return self.store.read("tag_counts")

    def load(self, elements: Elements, datasets: Collection[str]) -> None:
        tagged_df = _select_tagged(
            _keep_profiled_tags(_select_tagged(elements.stacked()))
        )
        counts_df = (
            _tag_count_deltas(tagged_df, 1)
            .groupBy(*_TAG_COUNT_KEY)
            .agg(F.sum("n_elements").alias("n_elements"))
        )
        self.store.replace(
            {"element_tags": tagged_df, "tag_counts": counts_df},
            dict.fromkeys(datasets, {}),
        )

    def follow(
        self,
        stream: DataFrame,
        baseline_df: DataFrame,
        checkpoint: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        tag_changes_df = _keep_profiled_tags(stream).select(
            *TYPED_KEY, "seq", "change_no", "op", "tags"
        )
        return feed.follow_latest_changes(
            tag_changes_df, baseline_df, self.merge, checkpoint, trigger_interval
        )

    def merge(self, latest_df: DataFrame) -> None:
        old_tags_df = self.store.read("element_tags").join(
            latest_df, TYPED_KEY, "left_semi"
        )
        new_tags_df = _select_tagged(select_upserts(latest_df))
        deltas = union_all(
            [_tag_count_deltas(old_tags_df, -1), _tag_count_deltas(new_tags_df, 1)]
        ).groupBy(*_TAG_COUNT_KEY)
        deltas = stage_keys(
            deltas.agg(F.sum("n_elements").alias("n_elements")).where(
                "n_elements != 0"
            ),
            "steps",
        )
        affected_counts_df = self.counts().join(
            deltas, list(_TAG_COUNT_KEY), "left_semi"
        )
        counts_df = (
            union_all([affected_counts_df, deltas])
            .groupBy(*_TAG_COUNT_KEY)
            .agg(F.sum("n_elements").alias("n_elements"))
        )
        patches = {
            "element_tags": build_patch(new_tags_df, latest_df.select(TYPED_KEY)),
            "tag_counts": build_patch(
                counts_df.where("n_elements > 0"), deltas.select(*_TAG_COUNT_KEY)
            ),
        }
        self.store.update(patches, self.store.progress())
        self.store.compact_fragmented()


def _keep_profiled_tags(df: DataFrame) -> DataFrame:
    node_tags, non_node_tags = (
        filter_tags(schema.profiled_tags(layer)) for layer in ("point", "line")
    )
    return df.withColumn(
        "tags", when(col("element_type") == "node", node_tags).otherwise(non_node_tags)
    )


def _select_tagged(df: DataFrame) -> DataFrame:
    return df.where("size(tags) > 0").select(*TYPED_KEY, "tags")


def _tag_count_deltas(tagged_df: DataFrame, sign: int) -> DataFrame:
    return tagged_df.selectExpr(
        "dataset",
        "element_type",
        "explode(tags) AS (tag_key, tag_value)",
        f"{sign}L n_elements",
    )
