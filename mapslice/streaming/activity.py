"""Streaming aggregation of mapping activity per area and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit
from pyspark.sql.streaming import StreamingQuery

from mapslice.functions.text import utc_date
from mapslice.operators.area_index import AreaIndex
from mapslice.operators.spatial_join import locate_points
from mapslice.store import Store, Table
from mapslice.streaming import feed

_MEASURES = ("n_edits", "n_created", "n_editors")
# Edits are deduplicated across overlapping datasets, so the counts are stored under a placeholder dataset.
_ALL = "all"


class Activity:
    """Daily counts of distinct node edits, creations and editors for each indexed area, stored under ``root``.

    Structured Streaming has no exact distinct count, so each change is exploded into one row per applicable measure,
    then deduplicated and counted. State is therefore keyed by edit, which avoids skew on busy areas.
    """

    def __init__(self, spark: SparkSession, root: str, index: AreaIndex):
        self.index = index
        self.key = (index.key, "edit_day")
        key_type = dict(index.tiles.dtypes)[index.key]
        fields = {
            "dataset": "string",
            index.key: key_type,
            "edit_day": "date",
            **dict.fromkeys(_MEASURES, "bigint"),
        }
        self.store = Store(spark, root, {"activity": Table(fields, self.key, self.key)})

    def counts(self) -> DataFrame:
        return self.store.read("activity").drop("dataset")

    def follow(
        self, stream_df: DataFrame, checkpoint: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming aggregation. There is no watermark, so late-arriving diffs are always counted."""
        located_df = locate_points(stream_df.where("element_type = 'node'"), self.index)
        measures_sql = """inline(array_compact(array(
            struct('n_edits' AS measure, id AS who, version AS which),
            if(op = 'create', struct('n_created' AS measure, id AS who, version AS which), NULL),
            if(uid IS NOT NULL, struct('n_editors' AS measure, uid AS who, 0 AS which), NULL))))"""
        counts_df = (
            located_df.select(
                self.index.key,
                utc_date("edited_at").alias("edit_day"),
                expr(measures_sql),
            )
            .dropDuplicates()
            .groupBy(*self.key)
            .agg(*(count_if(col("measure") == name).alias(name) for name in _MEASURES))
        )
        return feed.follow_updates(counts_df, self._store, checkpoint, trigger_interval)

    def _store(self, counts_df: DataFrame) -> None:
        self.store.update(
            {"activity": counts_df.withColumn("dataset", lit(_ALL))}, {_ALL: {}}
        )
        self.store.compact_fragmented()
