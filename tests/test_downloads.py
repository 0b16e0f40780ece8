"""Test reading snapshots, diffs and index pages. All corrupt files used here are synthetic."""

import gzip

import pytest

from mapslice import files
from mapslice.plans import catalog
from mapslice.sources import downloads
from mapslice.sources.landing import scan_landing, unpack_downloads
from mapslice.sources.tables import read_table
from mapslice.streaming import diff_files
from tests.builders import (
    NOON,
    diff,
    index_page,
    landed,
    node,
    pbf_block,
    relation,
    snapshot,
    way,
    write_tables,
)
from tests.compare import assert_same_rows

NODES = [
    node(2**40, -12.3456789, 1.5, name=" É\n", note="", ele="3") | {"uid": 77},
    node(3, 179.9999999, -89.0),
    node(4, 0.0, 0.0, note=""),
]
WAYS_AND_RELATIONS = [
    way(3, [2**40, 3, 3], highway="path"),
    way(4, []) | {"uid": 5},
    relation(3, "w3 n4 r9", type="route"),
    relation(4, ""),
]


@pytest.mark.parametrize("plain", [False, True])
def test_snapshot_elements_round_trip(spark, tmp_path, plain):
    content = snapshot(
        NODES, WAYS_AND_RELATIONS, dense=not plain, compress=not plain
    ) + pbf_block(b"Extension", b"skipped")
    assert_same_rows(
        catalog()["read_snapshot"](
            spark, write_tables(tmp_path, landed_files=[landed("a", None, content)])
        ).drop("area"),
        [
            ("node", 2**40, 1, NOON, 77, -12.3456789, 1.5, "", "ele=3|name= É\n|note="),
            ("node", 3, 1, NOON, None, 179.9999999, -89.0, "", ""),
            ("node", 4, 1, NOON, None, 0.0, 0.0, "", "note="),
            ("way", 3, 1, NOON, None, None, None, f"{2**40},3,3", "highway=path"),
            ("way", 4, 1, NOON, 5, None, None, "", ""),
            (
                "relation",
                3,
                1,
                NOON,
                None,
                None,
                None,
                "way:3:,node:4:,relation:9:",
                "type=route",
            ),
            ("relation", 4, 1, NOON, None, None, None, "", ""),
        ],
    )


def test_snapshot_splits_at_any_offset_and_corrupt_block_rejects_whole_file(
    spark, tmp_path, settings
):
    settings({downloads.SPLIT_SETTING: 97})
    blocks = [
        [node(100 * block + n, 1, 2, note="OSMData") for n in range(block % 7 * 5 + 1)]
        for block in range(30)
    ]
    valid_snapshot = snapshot(*blocks, compress=False)
    header_offset = valid_snapshot.index(b"OSMData\x18", len(valid_snapshot) // 2)
    # Simulate corruption by overwriting one block header in the middle of the file.
    corrupt_snapshot = (
        valid_snapshot[: header_offset - 6]
        + b"\xff" * 20
        + valid_snapshot[header_offset + 14 :]
    )
    input_dir = write_tables(
        tmp_path,
        landed_files=[
            landed("sound", None, valid_snapshot),
            landed("damaged", None, corrupt_snapshot),
        ],
    )
    actual = catalog()["read_snapshot"](spark, input_dir).select("area", "id")
    assert_same_rows(
        actual, [("sound", element["id"]) for block in blocks for element in block]
    )


def test_diff_text_is_unescaped_but_not_trimmed(spark, tmp_path):
    body = """
        <modify><relation id="1" version="2" timestamp="2021-03-01T12:00:00Z" uid="0">
            <member type="way" ref="5" role=""/><tag k="b" v=" &lt;x&#10;"/><tag k="a" v=""/>
        </relation></modify>
        <delete><node id="1" version="3" timestamp="2021-03-01T12:00:00Z"/></delete>"""
    assert_same_rows(
        catalog()["read_diff_files"](
            spark,
            write_tables(tmp_path, landed_files=[landed("a", 1_002_003, diff(body))]),
        ),
        [
            (
                "a",
                1_002_003,
                "modify",
                "relation",
                1,
                2,
                NOON,
                0,
                None,
                None,
                "way:5:",
                "a=|b= <x\n",
            ),
            ("a", 1_002_003, "delete", "node", 1, 3, NOON, None, None, None, "", ""),
        ],
    )


def test_unreadable_files_produce_no_rows_and_are_quarantined(spark, tmp_path):
    valid_snapshot = snapshot(NODES, WAYS_AND_RELATIONS)
    create_node_xml = '<create><node id="1"/></create>'
    # The error page and the corrupt files below are synthetic.
    error_page = b"<html><body>Busy</body></html>"
    invalid_snapshots = [
        b"",
        error_page,
        valid_snapshot[:-1],
        valid_snapshot + b"\0",
        valid_snapshot + pbf_block(b"OSMData", b"\x0a\x05x"),
        snapshot(needs=b"Magic"),
    ]
    invalid_diffs = [
        b"",
        error_page,
        gzip.compress(error_page),
        diff(create_node_xml)[:-3],
        diff(create_node_xml + "<modify>"),
        diff('<create><node id="x"/></create>'),
    ]
    invalid_files = [
        landed(f"bad{n}", None, content) for n, content in enumerate(invalid_snapshots)
    ]
    invalid_files += [
        landed("bad", seq, content) for seq, content in enumerate(invalid_diffs)
    ]
    valid_files = [
        landed("good", None, valid_snapshot),
        landed("good", 1, diff()),
        landed("good", 2, diff(create_node_xml * 10_001)),
    ]
    ignored_files = [
        {**valid_files[1], "path": "good-updates/000/000/003.osc.gz.tmp"},
        {**landed("x", 1, diff()), "area": "y"},
    ]
    table = read_table(
        spark,
        write_tables(
            tmp_path / "in", landed_files=invalid_files + valid_files + ignored_files
        ),
        "landed_files",
    )
    landing = unpack_downloads(table, str(tmp_path / "landing"))

    assert_same_rows(
        downloads.check_files(landing, str(tmp_path / "quarantine")).select(
            "path", "readable", "n_elements"
        ),
        [(file["path"], False, None) for file in invalid_files]
        + [
            (file["path"], True, count)
            for file, count in zip(valid_files, (7, 0, 10_001))
        ]
        + [(file["path"], None, None) for file in ignored_files],
    )
    for file in invalid_files:
        assert (tmp_path / "quarantine" / file["path"]).read_bytes() == file["content"]
        assert (
            (tmp_path / "quarantine" / f"{file['path']}.reason.txt").read_text().strip()
        )
    assert_same_rows(
        downloads.decode(landing).rows.groupBy("area").count(), [("good", 10_008)]
    )


def test_unsafe_paths_stay_inside_landing_dir_and_round_trip(spark, tmp_path):
    areas = ["../up", "/root", "a//b", "_hidden/.x", "côte d'or: 100%+"]
    table = read_table(
        spark,
        write_tables(
            tmp_path / "in", landed_files=[landed(area, 7, diff()) for area in areas]
        ),
        "landed_files",
    )
    unpack_downloads(table, str(tmp_path / "my landing"))
    assert sorted(entry.name for entry in tmp_path.iterdir()) == ["in", "my landing"]
    report = downloads.check_files(scan_landing(spark, str(tmp_path / "my landing")))
    assert_same_rows(
        report.select("area", "seq", "readable"), [(area, 7, True) for area in areas]
    )


def test_pending_diffs_ignore_invalid_links_and_span_directories(spark, tmp_path):
    html = """<A\nclass='x>y' HREF = '000.osc.gz'>1</A> <a href="002.osc.gz"> <a href="003.osc.gz.tmp">
        <a href="004.OSC.GZ"> <a data-href="005.osc.gz"> <abbr href="006.osc.gz"> <!-- <a href="007.osc.gz"> -->
        <a title=" href='008.osc.gz'">"""
    pages = [
        index_page("a/b", 998),
        index_page("a/b", 999),
        index_page("a/b", 1000) | {"html": html},
        index_page("new", 5),
    ]
    input_dir = write_tables(
        tmp_path, feed_pages=pages, mirror_state=[{"dataset": "a_b", "last_seq": 998}]
    )
    assert_same_rows(
        catalog()["pending_diffs"](spark, input_dir).select(
            "seq", "apply_order", "ready"
        ),
        [(999, 1, True), (1000, 2, True), (1002, 3, False)],
    )


def test_ingests_diffs_once_and_quarantines_corrupt_files(spark, tmp_path):
    valid_diff = diff('<create><node id="1"/></create>')
    landing_dir, table_dir, quarantine_dir, checkpoint_dir = (
        tmp_path / name for name in ("landing", "table", "bad", "checkpoint")
    )
    for batch in (
        [landed("a", 2, valid_diff), landed("a", 3, valid_diff[:-4])],
        [],
        [landed("a", 1, valid_diff)],
    ):
        for file in batch:
            files.write_bytes(str(landing_dir / file["path"]), file["content"])
        diff_files.ingest_diff_files(
            spark, *map(str, (landing_dir, table_dir, quarantine_dir, checkpoint_dir))
        ).awaitTermination()
    changes = diff_files.read_ingested(spark, str(table_dir)).where(
        "element_type IS NOT NULL"
    )
    assert_same_rows(
        changes.select("seq", "op", "id"), [(1, "create", 1), (2, "create", 1)]
    )
    assert [path.name for path in quarantine_dir.rglob("*.gz")] == ["003.osc.gz"]


def test_logs_every_unreadable_file(spark, tmp_path, caplog):
    invalid_files = [landed("a", seq, b"not a diff") for seq in range(150)]
    assert catalog()["read_diff_files"](
        spark, write_tables(tmp_path, landed_files=invalid_files)
    ).isEmpty()
    assert all(f"{file['path']} is unreadable" in caplog.text for file in invalid_files)
