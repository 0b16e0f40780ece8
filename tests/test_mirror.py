"""Tests for the store and for repeated, interrupted and resumed mirror runs."""

import os
import threading
import time
from datetime import timedelta

import pytest

from mapslice import cli
from mapslice.files import write_bytes
from mapslice.jobs import sync
from mapslice.jobs.mirror import Mirror, Progress
from mapslice.operators import assemble, features
from mapslice.plans import catalog, sql
from mapslice.sources.landing import unpack_downloads
from mapslice.sources.tables import read_elements, read_table
from mapslice.store import Store, Table, build_patch
from mapslice.streaming.diff_files import (
    follow_downloads,
    ingest_diff_files,
    read_ingested,
)
from mapslice.streaming.feed import read_change_stream
from mapslice.streaming.replicate import replicate
from mapslice.streaming.tag_counts import TagCounts
from tests.brute_force.queries import Expected
from tests.builders import (
    NOON,
    boundary,
    box,
    diff,
    element_tables,
    index_page,
    landed,
    node,
    relation,
    snapshot,
    way,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql

TABLE = Table(
    {"dataset": "string", "id": "bigint", "value": "string"}, ("dataset", "id"), ("id",)
)


def rows(spark, *values):
    return spark.createDataFrame(
        list(values), "dataset string, id bigint, value string"
    )


def test_store_writes_affect_only_target_datasets(spark, tmp_path):
    datasets = ["007", "", "a/b=c", "é'", *(f"d{n}" for n in range(9))]
    store = Store(spark, tmp_path, {"t": TABLE})
    store.replace(
        {"t": rows(spark, *((name, n, "old") for name in datasets for n in (1, 2)))},
        dict.fromkeys(datasets, {"n": 1}),
    )
    store.replace(
        {"t": rows(spark, ("", 5, "replaced"))}, {"": {"n": 2}, "d0": {"n": 2}}
    )
    store.update(
        {
            "t": build_patch(
                rows(spark, ("007", 1, "new")), rows(spark, ("007", 2, None))
            )
        },
        {"007": {"n": 2}},
    )
    store.update({"t": rows(spark, ("007", 1, "newer"))}, {"007": {"n": 3}})
    unchanged_rows = [
        (name, n, "old") for name in datasets[2:] if name != "d0" for n in (1, 2)
    ]
    expected = [("", 5, "replaced"), ("007", 1, "newer"), *unchanged_rows]
    assert_same_rows(store.read("t"), expected)
    assert_same_rows(store.read("t", ["007", "unknown"]), [("007", 1, "newer")])

    store.compact_fragmented(max_patches=1)
    assert len(list((tmp_path / "t").iterdir())) == 3
    assert_same_rows(store.read("t"), expected)
    assert store.progress()["007"] == {"n": 3}


def test_commits_are_atomic_and_reclaim_only_lists_directories_from_previous_runs(
    spark, tmp_path
):
    tables = {"a": TABLE, "b": TABLE}
    Store(spark, tmp_path, tables).replace(
        dict.fromkeys(tables, rows(spark, ("d", 1, "old"))), {"d": {"n": 1}}
    )
    previous_dirs = sorted(
        f"file:{path}" for path in tmp_path.glob("?/commit=*/holds=*")
    )
    store = Store(spark, tmp_path, tables)
    df = rows(spark, ("d", 1, "new"))
    with pytest.raises(Exception, match="lost"):
        store.replace(
            {
                "a": df,
                "b": df.selectExpr(
                    "dataset", "id", "string(raise_error('lost')) AS value"
                ),
            },
            {"d": {"n": 2}},
        )
    assert store.progress() == {"d": {"n": 1}}
    assert_same_rows(store.read("a"), [("d", 1, "old")])

    store.compact(store.progress())
    assert sorted(store.reclaim()) == previous_dirs
    assert len(list(tmp_path.glob("?/commit=*"))) == 4


def test_sync_stops_at_sequence_gap_then_resumes_cleans_and_is_idempotent(
    spark, tmp_path, capsys
):
    corners = [node(n, x, y) for n, (x, y) in enumerate(box(0, 0, 1, 1)[:4], 1)]
    content = snapshot(
        [*corners, node(5, 2, 2, place="town")],
        [
            way(1, [1, 2, 3, 4, 1], building="yes"),
            way(2, [1, 5], highway="primary"),
            way(3, [98, 99]),
        ],
        [relation(1, "w2", type="route", route="bus")],
    )
    bodies = [
        '<modify><node id="5" lon="3" lat="3"><tag k="place" v="city"/></node></modify>',
        "",
        '<modify><way id="1"><nd ref="1"/><nd ref="2"/><tag k="building" v="yes"/></way></modify>',
        '<delete><node id="5"/></delete><create><node id="5" lon="4" lat="4"/></create>',
        '<create><node id="6" lon="5" lat="5"><tag k="shop" v="bakery"/></node></create>',
    ]
    files = [
        landed("a/b", None, content),
        *(landed("a/b", 999 + i, diff(body)) for i, body in enumerate(bodies)),
    ]
    mirror = Mirror(spark, str(tmp_path / "mirror"))

    def run_sync(name: str, downloads: list[dict]) -> sync.SyncResult:
        folder = write_tables(
            tmp_path / name, landed_files=downloads, feed_pages=[index_page("a/b", 998)]
        )
        landing = unpack_downloads(
            read_table(spark, folder, "landed_files"), str(tmp_path / "landing")
        )
        reopened_mirror = Mirror(spark, str(tmp_path / "mirror"))
        return sync.sync_mirror(
            reopened_mirror,
            landing,
            read_table(spark, folder, "feed_pages"),
            areas="a/b, lost",
        )

    first = run_sync(
        "first",
        [
            *files[:2],
            *files[3:],
            landed("lost", None, content),
            landed("unasked", None, content),
        ],
    )
    assert_same_rows(
        first.report, [("a/b", "a_b", 1, 999, False, 1, 5, 3, 1, 1, 2, 1, 1)]
    )
    assert_same_rows(
        first.problems, [("a/b", 1000, "missing"), ("lost", None, "no_cursor")]
    )

    imported_dirs = sorted(
        f"file:{path}" for path in (tmp_path / "mirror").glob("*/commit=*/holds=*")
    )
    second = run_sync("second", files)
    assert_same_rows(
        second.report, [("a/b", "a_b", 4, 1003, True, 0, 6, 2, 1, 1, 3, 0, 1)]
    )
    assert (first.imported, second.imported, sorted(second.superseded)) == (
        ["a_b"],
        [],
        imported_dirs,
    )
    for table, rebuilt_df in assemble.build_feature_tables(
        features.build_shapes(mirror.elements())
    ).items():
        assert sorted(mirror.store.read(table).drop("bbox").collect()) == sorted(
            rebuilt_df.collect()
        )

    commits = sorted((tmp_path / "mirror" / "commits").iterdir())
    cli.main(
        [
            "sync",
            str(tmp_path / "landing"),
            str(tmp_path / "second" / "feed_pages.parquet"),
            str(tmp_path / "mirror"),
        ]
    )
    assert "|1003 " in capsys.readouterr().out
    assert sorted((tmp_path / "mirror" / "commits").iterdir()) == commits
    assert mirror.progress() == {"a_b": Progress(1003, 0)}


@pytest.fixture(scope="module")
def late_changes(spark, tmp_path_factory) -> str:
    """Write a change feed with out-of-order diffs, duplicate rows and a final batch with no pending changes."""

    def make_change(change_no: int, seq: int, day: int, op: str, element: dict) -> dict:
        return element | {
            "change_no": change_no,
            "seq": seq,
            "landed_at": NOON + timedelta(day),
            "op": op,
            "version": seq,
        }

    changes = [
        make_change(1, 13, 0, "delete", node(1, None, None)),
        make_change(2, 13, 0, "modify", node(2, 1.5, 0.5, shop="new")),
        make_change(2, 13, 0, "modify", node(2, 1.5, 0.5, shop="new")),
        make_change(3, 11, 0, "delete", node(3, None, None)),
        make_change(4, 12, 5, "modify", node(1, 0.5, 0.5, shop="stale")),
        make_change(5, 12, 5, "modify", node(2, 0.5, 0.5, shop="stale")),
        make_change(6, 12, 5, "create", node(3, 1.0, 0.5, shop="old")),
        make_change(7, 12, 5, "modify", way(1, [1], highway="track")),
        make_change(8, 10, 9, "delete", node(4, None, None)),
        make_change(9, 12, 9, "create", node(3, 1.0, 0.5) | {"dataset": "unmirrored"}),
    ]
    return write_tables(
        tmp_path_factory.mktemp("late"),
        **element_tables(
            *(node(n, 0.5, 0.5, shop="old") for n in range(1, 5)),
            node(1, 0.5, 0.5, shop="old") | {"dataset": "static"},
        ),
        map_changes=changes,
        mirror_state=[{"last_seq": 10}],
        boundaries=[
            boundary(2 * x + i, level, "land", [box(x, 0, x + 1, 1)])
            for x in (0, 1)
            for i, level in enumerate(("country", "province"))
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "replicate_changes_stream",
        "stream_tag_counts",
        "stream_country_points",
        "stream_changes_by_province",
    ],
)
def test_late_and_duplicate_changes_do_not_affect_streaming_results(
    spark, late_changes, name
):
    expected = (
        run_sql(sql.load_statement(name), late_changes)
        if name in sql.names()
        else getattr(Expected(late_changes), name)()
    )
    assert_same_rows(catalog()[name](spark, late_changes), expected)


def test_tag_counts_are_idempotent_on_feed_replay(spark, late_changes, tmp_path):
    counts = TagCounts(spark, str(tmp_path / "counts"))
    baseline = read_table(spark, late_changes, "mirror_state")
    counts.load(read_elements(spark, late_changes), ["d", "static"])
    read_table(spark, late_changes, "map_changes").write.parquet(str(tmp_path / "feed"))
    for checkpoint in ("first", "second"):
        counts.follow(
            read_change_stream(spark, str(tmp_path / "feed")),
            baseline,
            str(tmp_path / checkpoint),
        ).awaitTermination()
    assert_same_rows(
        counts.counts(), run_sql(sql.load_statement("stream_tag_counts"), late_changes)
    )


def test_reimport_replaces_one_area_and_deletes_its_old_directories(spark, tmp_path):
    mirror = Mirror(spark, str(tmp_path / "mirror"), with_features=False)
    for run_id, areas in ((1, None), (2, "a")):
        files = [landed(area, None, snapshot([node(run_id, 0, 0)])) for area in "ab"]
        folder = write_tables(
            tmp_path / str(run_id),
            landed_files=files,
            feed_pages=[index_page(area, run_id) for area in "ab"],
        )
        landing = unpack_downloads(
            read_table(spark, folder, "landed_files"), str(tmp_path / "landing")
        )
        sync.import_snapshots(
            mirror, landing, read_table(spark, folder, "feed_pages"), areas
        )
    assert mirror.store.reclaim() == []
    assert len(list((tmp_path / "mirror" / "nodes").glob("*/holds=*"))) == 2
    assert mirror.progress() == {"a": Progress(2), "b": Progress(1)}
    assert_same_rows(
        mirror.elements().nodes.select("dataset", "id"), [("a", 2), ("b", 1)]
    )


def test_replication_updates_features_and_cleans_at_interval(
    spark, late_changes, tmp_path
):
    mirror = Mirror(spark, str(tmp_path / "mirror"))
    feed_dir = str(tmp_path / "feed")
    mirror.load(read_elements(spark, late_changes), {"d": Progress(10)})
    read_table(spark, late_changes, "map_changes").write.parquet(feed_dir)
    replicate(
        mirror,
        read_change_stream(spark, feed_dir),
        mirror.state(),
        str(tmp_path / "at"),
        clean_interval=2,
    ).awaitTermination()
    assert mirror.progress() == {"d": Progress(13, 0)}
    assert mirror.elements().ways.isEmpty()
    assert_same_rows(
        mirror.features().select("osm_id", "shop"), [(2, "new"), (3, "old"), (4, "old")]
    )


def test_follow_downloads_applies_pending_diff_once_sequence_gap_is_filled(
    spark, tmp_path
):
    mirror = Mirror(spark, str(tmp_path / "mirror"), with_features=False)
    landing = tmp_path / "landing"
    pages_df = read_table(
        spark,
        write_tables(tmp_path / "in", feed_pages=[index_page("a", 1)]),
        "feed_pages",
    )
    diff_2, diff_3 = (
        landed("a", n, diff(f'<modify><node id="1" lon="{n}" lat="0"/></modify>'))
        for n in (2, 3)
    )
    for batch, expected_seq in (
        ([landed("a", None, snapshot([node(1, 1, 0)])), diff_3], 1),
        ([diff_2], 3),
    ):
        for file in batch:
            write_bytes(str(landing / file["path"]), file["content"])
        follow_downloads(
            mirror, str(landing), lambda: pages_df, str(tmp_path / "checkpoint")
        ).awaitTermination()
        assert (
            mirror.progress()["a"].last_seq
            == mirror.elements().nodes.first().lon
            == expected_seq
        )


def test_replication_counts_old_late_and_superseded_diffs_exactly_once(spark, tmp_path):
    mirror = Mirror(spark, str(tmp_path / "mirror"), with_features=False)
    feed_dir = tmp_path / "feed"
    changes = [
        node(1, seq, 0) | {"change_no": seq, "seq": seq, "op": "modify"}
        for seq in (11, 12, 13, 14, 15)
    ]
    changes.append(node(2, 0, 0) | {"change_no": 99, "seq": 12, "op": "create"})
    folder = write_tables(tmp_path / "in", map_changes=changes)
    mirror.load(read_elements(spark, folder), {"d": Progress(10)})
    baseline = mirror.state()
    for batch_filter, age_days in (("seq != 12", 0), ("seq IN (12, 13)", 8)):
        existing_files = set(feed_dir.glob("*.parquet"))
        read_table(spark, folder, "map_changes").where(batch_filter).write.mode(
            "append"
        ).parquet(str(feed_dir))
        for path in set(feed_dir.glob("*.parquet")) - existing_files:
            os.utime(path, (time.time() - age_days * 86_400,) * 2)
        query = replicate(
            mirror,
            read_change_stream(spark, str(feed_dir)),
            baseline,
            str(tmp_path / "at"),
            None,
        )
        query.awaitTermination()
    assert mirror.progress() == {"d": Progress(15, 5)}
    assert_same_rows(mirror.elements().nodes.select("id", "lon"), [(1, 15.0), (2, 0.0)])
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_redownloaded_diff_is_ingested_exactly_once(spark, tmp_path):
    landing = tmp_path / "landing"
    table = str(tmp_path / "table")
    mirror = Mirror(spark, str(tmp_path / "mirror"), with_features=False)
    pages_df = read_table(
        spark,
        write_tables(tmp_path / "in", feed_pages=[index_page("a", 1)]),
        "feed_pages",
    )
    write_bytes(str(landing / "a-latest.osm.pbf"), snapshot([node(1, 1, 0)]))
    valid_diff = landed("a", 2, diff('<modify><node id="1" lon="2" lat="0"/></modify>'))
    # The first download is deliberately truncated.
    for content, n_changes in (
        (valid_diff["content"][:-9], 0),
        (valid_diff["content"], 1),
        (valid_diff["content"], 1),
    ):
        write_bytes(str(landing / valid_diff["path"]), content)
        ingest_diff_files(
            spark, str(landing), table, str(tmp_path / "bad"), str(tmp_path / "at")
        ).awaitTermination()
        follow_downloads(
            mirror, str(landing), lambda: pages_df, str(tmp_path / "clock")
        ).awaitTermination()
        assert read_ingested(spark, table).where("op = 'modify'").count() == n_changes
        assert mirror.progress()["a"].last_seq == 1 + n_changes


def test_small_datasets_share_files_and_update_independently(spark, tmp_path):
    datasets = [f"é{n}" for n in range(200)]
    store = Store(spark, tmp_path, {"t": TABLE})
    large_df = spark.range(100_000).selectExpr(
        "'large' AS dataset", "id", "'old' AS value"
    )
    small_df = rows(spark, *((name, n, "old") for name in datasets for n in (1, 2)))
    store.replace(
        {"t": small_df.union(large_df)}, dict.fromkeys([*datasets, "large"], {"n": 1})
    )
    assert len(list(tmp_path.glob("t/*/holds=*"))) == 17
    large_dataset_files = sorted(store.read("t", ["large"]).inputFiles())

    patched_datasets = datasets[:100]
    upserts_df, deletes_df = (
        rows(spark, *((name, n, "new") for name in patched_datasets)) for n in (1, 2)
    )
    store.update(
        {"t": build_patch(upserts_df, deletes_df)},
        dict.fromkeys(patched_datasets, {"n": 2}),
    )
    store.replace(
        {"t": rows(spark, (datasets[100], 5, "replaced"))}, {datasets[100]: {"n": 3}}
    )
    expected = [(name, 1, "new") for name in patched_datasets] + [
        (datasets[100], 5, "replaced")
    ]
    expected += [(name, n, "old") for name in datasets[101:] for n in (1, 2)]
    assert_same_rows(store.read("t", datasets), expected)
    assert_same_rows(store.read("t", datasets[:1]), expected[:1])

    progress = store.progress()
    store.compact(dict.fromkeys(patched_datasets, {"n": 2}), instead={"t": upserts_df})
    assert store.reclaim() == []
    reopened_store = Store(spark, tmp_path, {"t": TABLE})
    assert_same_rows(reopened_store.read("t", datasets), expected)
    assert reopened_store.progress() == progress
    assert (
        sorted(reopened_store.read("t", ["large"]).inputFiles()) == large_dataset_files
    )
    assert spark.read.parquet(str(tmp_path / "t")).count() == len(expected) + 100_000


def test_polling_stream_ingests_new_diffs_without_checkpointing_file_paths(
    spark, tmp_path
):
    landing = tmp_path / "landing"
    table = str(tmp_path / "table")
    checkpoint = tmp_path / "at"
    areas = [f"land/area-{n}" for n in range(2100)]
    for area in areas[1:]:
        write_bytes(str(landing / landed(area, 2, b"")["path"]), diff())
    query = ingest_diff_files(
        spark, str(landing), table, str(tmp_path / "bad"), str(checkpoint), "2 seconds"
    )
    try:
        write_bytes(str(landing / landed(areas[0], 2, b"")["path"]), diff())
        query.processAllAvailable()
        deadline = time.monotonic() + 60
        while (
            read_ingested(spark, table).count() < len(areas)
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
    finally:
        query.stop()
        for thread in threading.enumerate():
            if "keep_looking" in thread.name:
                thread.join()
    assert_same_rows(
        read_ingested(spark, table).select("area", "n_elements"),
        [(area, 0) for area in areas],
    )
    assert not any(
        b".osc.gz" in path.read_bytes() for path in checkpoint.glob("sources/*/*")
    )


def test_importing_many_small_areas_writes_few_files(spark, tmp_path):
    sizes = {f"area{n}": 1 + n % 3 for n in range(100)}
    files = [
        landed(area, None, snapshot([node(n + 1, 0, 0) for n in range(size)]))
        for area, size in sizes.items()
    ]
    folder = write_tables(
        tmp_path / "in",
        landed_files=files,
        feed_pages=[index_page(area, 1) for area in sizes],
    )
    mirror = Mirror(spark, str(tmp_path / "mirror"), with_features=False)
    landing = unpack_downloads(
        read_table(spark, folder, "landed_files"), str(tmp_path / "landing")
    )
    report_df = sync.import_snapshots(
        mirror, landing, read_table(spark, folder, "feed_pages")
    )
    assert_same_rows(report_df.select("area", "n_nodes"), list(sizes.items()))
    assert len(list((tmp_path / "mirror").rglob("*.parquet"))) <= 16
