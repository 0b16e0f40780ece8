"""Tests for reading GIS files in row ranges and batches, which keeps memory usage independent of file size."""

import pytest
from pyspark.sql.functions import spark_partition_id

from mapslice.sinks.gis import write_layers
from mapslice.sources import gis
from mapslice.sources.tables import read_features
from tests.builders import line, write_tables
from tests.compare import assert_same_rows

N_LINES = 13_000


@pytest.mark.parametrize("file_format", ["shp", "sqlite"])
def test_large_file_is_fully_read_across_multiple_partitions(
    spark, tmp_path, monkeypatch, file_format
):
    monkeypatch.setattr(gis, "_RANGE_ROWS", 6_000, raising=False)
    lines = [
        line(n, [(x, 1) for x in range(2 + n % 3)], name=f"é{n}")
        for n in range(N_LINES)
    ]
    features_df, out_dir = read_features(
        spark, write_tables(tmp_path / "in", layer_lines=lines)
    ), str(tmp_path / "a #b")
    result_df = gis.read_layers(
        write_layers(features_df, out_dir, file_format).manifest,
        out_dir,
        ["osm_id", "name"],
    )
    expected = [(n, f"é{n}", 2 + n % 3) for n in range(N_LINES)]
    assert_same_rows(
        result_df.selectExpr("osm_id", "name", "size(geom.pieces[0][0]) AS n_vertices"),
        expected,
    )
    assert result_df.select(spark_partition_id()).distinct().count() > 1
