"""Tests that the initial sync avoids redundant computation."""

from mapslice.jobs.mirror import Mirror
from mapslice.jobs.sync import sync_mirror
from mapslice.sources.landing import unpack_downloads
from mapslice.sources.tables import read_table
from tests.builders import (
    diff,
    index_page,
    landed,
    node,
    relation,
    snapshot,
    way,
    write_tables,
)
from tests.compare import assert_same_rows


def test_initial_sync_merges_diffs_once_per_element_table(
    spark, tmp_path, parquet_writes
):
    snapshot_content = snapshot(
        [node(1, 0, 0), node(2, 1, 1)],
        [way(1, [1, 2], highway="primary"), way(2, [98, 99])],
        [relation(1, "w1", type="route", route="bus")],
    )
    diff_content = diff(
        '<modify><node id="2" lon="3" lat="3"><tag k="place" v="city"/></node></modify>'
    )
    downloads = [landed("a", None, snapshot_content), landed("a", 8, diff_content)]
    input_dir = write_tables(
        tmp_path / "in", landed_files=downloads, feed_pages=[index_page("a", 7)]
    )
    landing = unpack_downloads(
        read_table(spark, input_dir, "landed_files"), str(tmp_path / "landing")
    )
    mirror = Mirror(spark, str(tmp_path / "mirror"))
    pages_df = read_table(spark, input_dir, "feed_pages")
    result = sync_mirror(mirror, landing, pages_df, clean_interval=1)
    assert_same_rows(result.report, [("a", "a", 1, 8, True, 0, 2, 1, 1, 1, 2, 0, 1)])
    assert sum("/changes-" in plan for _, plan in parquet_writes) == 3
