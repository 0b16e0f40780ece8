"""CSV writer for the tag profile."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    create_map,
    lit,
    map_from_entries,
    replace,
    sequence,
    size,
    struct,
    transform,
    when,
)

from mapslice import files
from mapslice.runtime import literal_table, locate, stage

_LINE_END = "\r\n"
# Empty strings are also quoted, to distinguish them from missing cells.
_NEEDS_QUOTES = r"""[",\r\n]|\A\s|\s\z|\A\z"""


def write_profile_sheets(
    cells: DataFrame, headers: Mapping[str, Sequence[str]], out_dir: str, threshold: int
) -> DataFrame:
    """Write ``<layer>_tags_<threshold>.csv`` for each layer in ``headers`` and return its ``path`` and ``n_values``.

    ``cells`` has the columns ``geom_layer``, ``column_no``, ``row_no`` and ``tag_value``. Spark builds and sorts the
    lines and the writer task only streams them out, so a whole file is never held in memory.
    """
    spark = cells.sparkSession
    out_dir = locate(spark, out_dir)
    header_cells = [
        (layer, i, 0, name)
        for layer, names in headers.items()
        for i, name in enumerate(names, 1)
    ]
    header_cells = literal_table(
        spark,
        header_cells,
        "geom_layer string, column_no int, row_no int, tag_value string",
    )
    value = col("tag_value")
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    escaped = when(value.rlike(_NEEDS_QUOTES), quoted).otherwise(value)
    column_counts = create_map(
        *(
            lit(entry)
            for layer, names in headers.items()
            for entry in (layer, len(names))
        )
    )
    fields = transform(
        sequence(lit(1), column_counts[col("geom_layer")]), lambda i: col("filled")[i]
    )
    return stage(
        cells.where("row_no > 0")
        .select(header_cells.columns)
        .unionByName(header_cells)
        .groupBy("geom_layer", "row_no")
        .agg(
            map_from_entries(collect_list(struct("column_no", escaped))).alias("filled")
        )
        .select(
            "geom_layer",
            "row_no",
            array_join(fields, ",", "").alias("line"),
            size("filled").alias("n_cells"),
        )
        .repartition("geom_layer")
        .sortWithinPartitions("geom_layer", "row_no")
        .mapInArrow(
            partial(_write_csv_batches, out_dir, threshold),
            "geom_layer string, path string, n_values bigint",
        ),
        "sheets",
    )


def _write_csv_batches(
    out_dir: str, threshold: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for layer, layer_rows in groupby(rows, itemgetter("geom_layer")):
        path = files.join(out_dir, f"{layer}_tags_{threshold}.csv")
        n_values = 0
        with files.create_file(path) as stream:
            for chunk in batched(layer_rows, 10_000):
                stream.write("".join(row["line"] + _LINE_END for row in chunk).encode())
                n_values += sum(row["n_cells"] for row in chunk if row["row_no"])
        yield pa.record_batch(
            {"geom_layer": [layer], "path": [path], "n_values": [n_values]}
        )
