"""Distributed row numbering for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from mapslice.runtime import stage, stage_keys


def number_rows(
    df: DataFrame,
    group_columns: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Add a 1-based row number within each group, equivalent to ``row_number``.

    Rows are range-partitioned, sorted and counted per partition; only those counts go through a window function. If
    ``order_by`` is empty, rows are numbered in their existing partitions and are not shuffled.
    """
    sorted_df = stage(
        (df.repartitionByRange(*group_columns, *order_by) if order_by else df)
        .sortWithinPartitions(*group_columns, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        ),
        "sorted",
    )
    n_preceding = F.sum("_size").over(
        Window.partitionBy(*group_columns).orderBy("_range")
    ) - col("_size")
    offsets = (
        sorted_df.groupBy(*group_columns, "_range")
        .agg(count("*").alias("_size"), F.min("_place").alias("_first"))
        .select(
            *group_columns, "_range", (n_preceding - col("_first") + 1).alias("_shift")
        )
    )
    with_offsets = sorted_df.join(
        stage_keys(offsets, "shifts"), [*group_columns, "_range"]
    )
    return with_offsets.select(
        *df.columns, expr("_place + _shift").alias(output_column)
    )
