"""Tests for query plan properties that matter at scale: scan pruning, shuffles and skew handling."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from mapslice import files, runtime, schema
from mapslice.jobs.export import export_area, extract_area
from mapslice.jobs.mirror import Mirror, Progress
from mapslice.operators.skew import ROWS_PER_KEY_SETTING, SALT_COLUMN, salt_skewed_keys
from mapslice.plans import catalog, inputs
from mapslice.runtime import (
    BROADCAST_SETTING,
    CHECKPOINT_SETTING,
    run_concurrently,
    stage,
    stage_keys,
    staging_scope,
)
from mapslice.sources.tables import read_elements, read_features
from mapslice.store import Store, Table
from tests.builders import (
    boundary,
    box,
    element_tables,
    node,
    point,
    polygon,
    way,
    write_tables,
)
from tests.compare import assert_same_rows


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": 2000})

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "apply_tagsets",
        "preset_boundaries",
        "unpivot_tags",
        "build_points",
        "join_points",
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(
    spark, data_dir, plan_of, name
):
    assert not re.search(
        r"\bExchange|Python|NestedLoop|Cartesian",
        plan_of(catalog()[name](spark, data_dir)),
    )


def test_tag_filter_prunes_unused_columns(spark, data_dir, plan_of):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        plan_of(catalog()["preset_boundaries"](spark, data_dir)),
    )
    assert read_schemas == [
        "osm_id:bigint,dataset:string,admin_level:string,boundary:string"
    ] * len(schema.LAYERS)


@pytest.fixture
def staged_plans(monkeypatch, plan_of) -> list[str]:
    """Capture the query plan of every subsequent Parquet write."""
    plans, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda w, *args: plans.append(plan_of(w._df)) or write(w, *args),
    )
    return plans


def test_mirror_export_pushes_down_bbox_filter(spark, tmp_path, request):
    towns = element_tables(
        node(1, 0.5, 0.5, place="town"), node(2, 50, 50, place="town")
    )
    folder = write_tables(
        tmp_path / "in",
        boundaries=[boundary(1, "country", "Land", [box(0, 0, 1, 1)])],
        **towns,
    )
    mirror = Mirror(spark, str(tmp_path / "mirror"))
    mirror.load(read_elements(spark, folder), {"d": Progress(1)})
    plans = request.getfixturevalue("staged_plans")
    extract_df = extract_area(
        mirror.features(), inputs.boundaries(spark, folder), "country", "land"
    )
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(bbox.xmin,1.2", "".join(plans))
    assert [row.osm_id for row in extract_df.collect()] == [1]


def test_export_scans_each_layer_once_and_filters_by_bbox_before_serializing(
    spark, data_dir, staged_plans, plan_of
):
    features_df = read_features(spark, data_dir)
    boundaries_df = inputs.boundaries(spark, data_dir)
    extract_df = extract_area(features_df, boundaries_df, "country", inputs.COUNTRY)
    (plan,) = [
        plan
        for plan in (*staged_plans, plan_of(extract_df))
        if "layer_lines.parquet" in plan
    ]
    assert plan.count("layer_lines.parquet") == 1
    plan_before_to_json = re.search(
        r"layer_lines\.parquet(.*?)(to_json|ToJson)", plan, re.S
    )[1]
    assert re.search(r"Condition : .*array_max", plan_before_to_json)


def test_reading_one_dataset_scans_only_its_files(spark, tmp_path):
    store = Store(
        spark,
        tmp_path,
        {"t": Table({"dataset": "string", "id": "bigint"}, ("dataset", "id"))},
    )
    df = spark.range(400).selectExpr("'d' || id % 40 AS dataset", "id")
    store.replace({"t": df}, {f"d{n}": {} for n in range(40)})
    (path,) = store.read("t", ["d7"]).inputFiles()
    assert pq.read_metadata(path.removeprefix("file://")).num_rows == 10


def test_paths_without_scheme_use_default_filesystem(spark, tmp_path):
    input_uri = f"file:{write_tables(tmp_path / 'in', **element_tables(node(1, 0.5, 0.5, place='town')))}"
    fs_root = tmp_path / "cluster"
    base_path = f"/{files.unique_name('data')}"
    session = spark.newSession()
    fs_root.mkdir()
    session.conf.set("fs.defaultFS", "viewfs://made-up/")
    session.conf.set("fs.viewfs.mounttable.made-up.linkFallback", fs_root.as_uri())
    mirror = Mirror(session, f"{base_path}/mirror")
    mirror.load(read_elements(session, input_uri), {"d": Progress(1)})
    export_area(mirror.features(), None, f"{base_path}/extracts", "all", "all")
    for pattern in (
        "mirror/commits/*.json",
        "mirror/points/*/*/*.parquet",
        "extracts/all.sqlite.zip",
    ):
        assert len(list(fs_root.glob(f"*/{pattern}"))) == 1
    assert not files.exists(base_path)


def test_query_leaves_session_config_unchanged(spark, data_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    catalog()["list_extracts"](session, data_dir)
    assert session.conf.getAll == original_conf


def test_initial_shuffle_partitions_scale_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "_STORED_BYTES_PER_PARTITION", 10)
    (tmp_path / "stored").write_bytes(bytes(1000))
    runtime.tune_shuffle_partitions(session := spark.newSession(), str(tmp_path))
    assert (
        session.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
        == "100"
    )


def test_polygon_nesting_in_dense_cell(spark, tmp_path):
    rng = random.Random(0)
    squares = [
        (
            rng.uniform(0.3, 0.31),
            rng.uniform(0.3, 0.31),
            rng.choice([0.1] * 9 + [0.101]),
        )
        for _ in range(1500)
    ]
    boxes = [(x, y, x + side, y + side) for x, y, side in squares]
    rows = [
        polygon(n, [box(*bbox)], way_area=squares[n][2] + n / 1e9)
        for n, bbox in enumerate(boxes)
    ]

    def find_enclosing(a: tuple) -> list[int]:
        return [
            n
            for n, b in enumerate(boxes)
            if b[0] < a[0] and b[1] < a[1] and b[2] > a[2] and b[3] > a[3]
        ]

    expected = [
        ("d", n, len(outer := find_enclosing(bbox)), min(outer, default=None))
        for n, bbox in enumerate(boxes)
    ]
    assert_same_rows(
        catalog()["polygon_nesting"](
            spark, write_tables(tmp_path, layer_polygons=rows)
        ),
        expected,
    )


def test_applies_tagsets_beyond_single_scan_limit(spark, tmp_path):
    body_template = '{"includeByValue": [{"tagName": "shop", "values": ["<%d>"]}]}'
    tagsets = [{"tagset": f"t{n}", "body": body_template % n} for n in range(2001)]
    folder = write_tables(
        tmp_path,
        tagsets=tagsets,
        layer_points=[point(1, 0, 0, shop="<7><2000>"), point(2, 0, 0)],
    )
    assert_same_rows(
        catalog()["apply_tagsets"](spark, folder),
        [(name, "d", "point", 1) for name in ("t7", "t2000")],
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(1 << 20, "BroadcastHashJoin"), (1 << 10, "SortMergeJoin")]
)
def test_join_keys_are_broadcast_only_within_threshold(
    spark, settings, plan_of, limit, join
):
    settings({BROADCAST_SETTING: limit})
    assert join in plan_of(
        spark.range(10**9).join(stage_keys(spark.range(100), "keys"), "id", "left_semi")
    )


def test_salts_only_skewed_keys_even_with_identical_rows(spark, settings):
    settings({ROWS_PER_KEY_SETTING: 100})
    df = spark.range(3000).selectExpr(
        "CASE WHEN id < 1000 THEN 0 WHEN id > 1000 THEN id DIV 10 END AS place"
    )
    salted_df, lookup_df = salt_skewed_keys(
        df, spark.range(200).selectExpr("id AS place", "-id AS partner"), ["place"]
    )
    assert (
        salted_df.groupBy("place", SALT_COLUMN).count().agg({"count": "max"}).first()[0]
        < 150
    )
    assert lookup_df.count() == 200 + 9
    joined_df = salted_df.join(lookup_df, ["place", SALT_COLUMN], "left").select(
        "place", "partner"
    )
    expected = (
        [(0, 0)] * 1000
        + [(None, None)]
        + [(n // 10, -(n // 10) if n < 2000 else None) for n in range(1001, 3000)]
    )
    assert_same_rows(joined_df, expected)


def test_staged_results_use_checkpoint_directory_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    with staging_scope(session):
        (staged_files,) = run_concurrently(
            session, [lambda: stage(session.range(3), "numbers").inputFiles()]
        )
    assert staged_files and all(str(tmp_path) in path for path in staged_files)
    assert list(tmp_path.iterdir()) == []


def test_compaction_reduces_file_count_and_balances_rows_with_equal_sort_keys(
    spark, tmp_path
):
    table = Table(
        {"dataset": "string", "cell": "int", "text": "string"},
        key=("text",),
        order=("cell",),
    )
    store = Store(spark, tmp_path, {"t": table})
    for start in range(0, 100_000, 20_000):
        batch_df = spark.range(start, start + 20_000).selectExpr(
            "'d' dataset", "7 cell", "sha2(string(id), 256) text"
        )
        store.update({"t": batch_df}, {"d": {}})
    n_files_before = len(store.read("t").inputFiles())
    store.compact(store.progress())
    store.reclaim()
    row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    ]
    assert 1 < len(row_counts) < n_files_before
    assert sum(row_counts) == 100_000 and max(row_counts) < 2 * min(row_counts)


def test_mirror_plans_do_not_inline_large_dataset_lists(spark, tmp_path, staged_plans):
    datasets = [f"area{n}" for n in range(300)]
    elements = [
        e | {"dataset": name}
        for name in (*datasets, "unasked")
        for e in (node(1, 0, 0), way(1, [9]))
    ]
    mirror = Mirror(spark, str(tmp_path / "mirror"), with_features=False)
    source_elements = read_elements(
        spark, write_tables(tmp_path / "in", **element_tables(*elements))
    )
    mirror.load(
        source_elements, dict.fromkeys(datasets, Progress(1)), prune=datasets[1:]
    )
    assert not any(re.search(r"area\d+, ?area\d+", plan) for plan in staged_plans)
    expected = [(name, "node") for name in datasets] + [(datasets[0], "way")]
    assert_same_rows(
        mirror.elements().stacked().select("dataset", "element_type"), expected
    )


def test_large_node_table_is_written_without_shuffle(
    spark, tmp_path, monkeypatch, staged_plans
):
    monkeypatch.setattr("mapslice.store._UNSHUFFLED_BYTES", 1, raising=False)
    folder = write_tables(
        tmp_path / "in", **element_tables(node(2, 0, 0), node(1, 1, 1))
    )
    mirror = Mirror(spark, str(tmp_path / "mirror"), with_features=False)
    original_conf = spark.conf.getAll
    mirror.load(read_elements(spark, folder), {"d": Progress(1)})
    assert "map_nodes" in "".join(staged_plans) and "Exchange" not in "".join(
        staged_plans
    )
    assert [row.id for row in mirror.elements().nodes.collect()] == [1, 2]
    assert spark.conf.getAll == original_conf


def test_patch_with_few_wide_rows_does_not_trigger_shuffle_on_read(
    spark, tmp_path, settings, plan_of
):
    table = Table(
        {"dataset": "string", "id": "bigint", "text": "string"}, ("dataset", "id")
    )
    store = Store(spark, tmp_path, {"t": table})
    long_text_expr = "array_join(transform(sequence(1, 9000), n -> md5('' || n)), '')"
    store.replace(
        {"t": spark.range(9).selectExpr("'d' dataset", "id", "'old' text")}, {"d": {}}
    )
    store.update(
        {"t": spark.range(1).selectExpr("'d' dataset", "id", f"{long_text_expr} text")},
        {"d": {}},
    )
    settings({BROADCAST_SETTING: 1 << 20})
    assert "SortMergeJoin" not in plan_of(store.read("t"))
    assert_same_rows(
        store.read("t").selectExpr("id", "text = 'old' AS is_old"),
        [(n, n > 0) for n in range(9)],
    )


def test_audit_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch, staged_plans
):
    monkeypatch.setattr(runtime, "_DENSE_BYTES_PER_PARTITION", 200, raising=False)
    elements = element_tables(
        node(1, 0, 0), node(2, 0, 0) | {"dataset": "other"}, way(1, [1, 2, 3, 2])
    )
    audit_df = catalog()["audit_references"](spark, write_tables(tmp_path, **elements))
    assert_same_rows(audit_df, [("d", "way", 1, 4, 3, 2, 2)])
    partition_counts = re.findall(
        r"hashpartitioning\(.*, (\d+)\)", "".join(staged_plans)
    )
    assert min(map(int, partition_counts)) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
