"""Per-area point extracts, updated incrementally from the change feed."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mapslice import schema
from mapslice.operators import assemble
from mapslice.operators.area_index import AreaIndex
from mapslice.operators.changes import select_upserts
from mapslice.operators.elements import KEY
from mapslice.operators.spatial_join import locate_points
from mapslice.store import Store, Table, build_patch
from mapslice.streaming import feed


class AreaPoints:
    """The tagged nodes of each indexed area, stored under ``root`` and partitioned by area.

    A changed node is deleted from every extract and inserted into those whose areas now contain it, so one idempotent
    operation handles moves across boundaries, deletes and replayed batches.
    """

    def __init__(self, spark: SparkSession, root: str, index: AreaIndex):
        self.index = index
        self.fields = {
            **schema.element_fields("node"),
            index.key: dict(index.tiles.dtypes)[index.key],
        }
        table = Table(self.fields, tuple(KEY), ("id",), folder_columns=(index.key,))
        self.store = Store(spark, root, {"points": table})

    def points(self) -> DataFrame:
        return self.store.read("points")

    def load(self, nodes_df: DataFrame, datasets: Collection[str]) -> None:
        self.store.replace(
            {"points": self._placed(nodes_df)}, dict.fromkeys(datasets, {})
        )

    def follow(
        self,
        stream_df: DataFrame,
        baseline_df: DataFrame,
        checkpoint: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        nodes_df = stream_df.where("element_type = 'node'").drop("nodes", "members")
        return feed.follow_latest_changes(
            nodes_df, baseline_df, self.merge, checkpoint, trigger_interval
        )

    def merge(self, latest_changes_df: DataFrame) -> None:
        patch_df = build_patch(
            self._placed(select_upserts(latest_changes_df)),
            latest_changes_df.select(KEY),
        )
        self.store.update({"points": patch_df}, self.store.progress())
        self.store.compact_fragmented()

    def _placed(self, nodes_df: DataFrame) -> DataFrame:
        return locate_points(
            nodes_df.where(assemble.has_layer_tag("point")), self.index
        ).select(*self.fields)
