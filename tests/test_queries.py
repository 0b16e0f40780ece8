"""Validate each catalog query against its reference SQL, a brute-force implementation or its error bounds.

Each query runs on the sample tables and on a small generated map with deliberately dirty data.
"""

import re
from collections import Counter, defaultdict
from concurrent.futures import Future, ThreadPoolExecutor
from statistics import fmean

import pyarrow as pa
import pytest

from mapslice import schema
from mapslice.plans import catalog, sql
from tests.brute_force import planar
from tests.brute_force.queries import Expected
from tests.builders import write_tables
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.dirty_map import DirtyMap

QUERIES = catalog()


@pytest.fixture(scope="module", params=["sample", "dirty"])
def folder(request, spark, tmp_path_factory) -> str:
    if request.param == "sample":
        return request.getfixturevalue("data_dir")
    tables = DirtyMap(seed=11).tables()
    traced_tables = {
        f"traced_{kind}s": tables[f"map_{kind}s"] for kind in schema.ELEMENT_TYPES
    }
    return write_tables(tmp_path_factory.mktemp("dirty"), **tables, **traced_tables)


@pytest.fixture(scope="module")
def expected(folder) -> Expected:
    return Expected(folder)


@pytest.fixture(scope="module")
def outcomes(request, spark, folder) -> dict[str, Future]:
    """Run the selected queries concurrently, since a single query on tables this small leaves most cores idle."""
    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda name: QUERIES[name](spark, folder).toArrow(), name)
            for name in set(selected)
        }


@pytest.fixture
def result(outcomes, name) -> pa.Table:
    return outcomes[name].result()


def parametrize_query(name: str):
    return pytest.mark.parametrize("name", [name])


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(folder, name, result):
    sql_result = run_sql(sql.load_statement(name), folder)
    assert result.column_names == sql_result.column_names
    assert_same_rows(result, sql_result)


@pytest.mark.parametrize("name", [name for name in QUERIES if hasattr(Expected, name)])
def test_query_matches_brute_force(expected, name, result):
    assert_same_rows(result, getattr(expected, name)())


@parametrize_query("approx_tag_cardinality")
def test_tag_cardinality_is_within_five_percent(expected, result):
    tag_values = {
        (layer, tag): [] for layer in schema.LAYERS for tag in schema.layer_tags(layer)
    }
    for row in expected.tables.rows:
        for tag, value in row.tags.items():
            tag_values[row.layer, tag].append(value)
    rows = collect_rows(result)
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(values)) for key, values in tag_values.items()],
    )
    for layer, tag, _, estimate in rows:
        assert estimate == pytest.approx(len(set(tag_values[layer, tag])), rel=0.05)


@parametrize_query("approx_frequent_tags")
def test_frequent_raw_tags_are_within_a_tenth_of_a_percent(expected, result):
    estimates = {row[:3]: row[3:] for row in collect_rows(result)}
    for kind in schema.ELEMENT_TYPES:
        counts = Counter(
            (kind, *tag)
            for row in expected.tables.read(f"map_{kind}s")
            for tag in row["tags"] or ()
        )
        total = counts.total()
        assert {
            tag for tag, count in counts.items() if count >= 0.005 * total
        } <= estimates.keys()
        for tag in (tag for tag in estimates if tag[0] == kind):
            assert counts[tag] >= 0.004 * total
            assert estimates[tag] == (
                pytest.approx(counts[tag], abs=0.001 * total),
                total,
            )


@parametrize_query("approx_area_quantiles")
def test_area_quantile_rank_error_is_within_half_a_percent(expected, result):
    areas = defaultdict(list)
    for row in expected.tables.layer("polygon"):
        kinds = [
            tag
            for tag in (
                "building",
                "boundary",
                "landuse",
                "natural",
                "leisure",
                "amenity",
            )
            if tag in row.tags
        ]
        if row.row["way_area"] is not None:
            areas[(*kinds, "other")[0]].append(row.row["way_area"])
    rows = collect_rows(result)
    assert {kind: n_rows for kind, n_rows, *_ in rows} == {
        kind: len(values) for kind, values in areas.items()
    }
    for kind, n_rows, *estimates in rows:
        for quantile, estimate in zip((0.1, 0.5, 0.99), estimates):
            ranks = [
                rank
                for rank, area in enumerate(sorted(areas[kind]), 1)
                if area == estimate
            ]
            assert any(
                abs(rank - quantile * n_rows) <= 0.005 * n_rows + 1 for rank in ranks
            )


@parametrize_query("approx_landuse_cover")
def test_landuse_coverage_is_within_a_tenth_of_a_percent(expected, result):
    estimates = {
        (area, landuse): coverage for area, landuse, coverage in collect_rows(result)
    }
    assert estimates == pytest.approx(
        expected.true_landuse_cover(), rel=1e-3, abs=1e-12
    )


@parametrize_query("predict_road_surface")
def test_road_surface_brier_score_is_no_worse_than_highway_class_baseline(
    expected, result
):
    paved = {"paved", "asphalt", "concrete", "paving_stones", "cobblestone", "metal"}
    unpaved = {"unpaved", "ground", "dirt", "gravel", "sand", "compacted", "grass"}
    highways = defaultdict(list)
    surfaces = defaultdict(set)
    for row in expected.tables.layer("line"):
        if row.osm_id is not None and "highway" in row.tags:
            highways[row.osm_id].append(row.tags["highway"])
            if "surface" in row.tags:
                surfaces[row.osm_id].add(row.tags["surface"].lower().strip(" "))
    labels = {
        osm_id: values <= paved
        for osm_id, values in surfaces.items()
        if values <= paved or values <= unpaved
    }
    rows = collect_rows(result)
    assert_same_rows(
        [row[:2] for row in rows], [(osm_id, labels.get(osm_id)) for osm_id in highways]
    )
    assert all(
        0 <= probability <= 1 and held_out == (osm_id % 5 == 0)
        for osm_id, _, held_out, probability in rows
    )

    train_labels, test_rows = defaultdict(list), []
    for osm_id, is_paved, held_out, probability in rows:
        if is_paved is not None and held_out:
            test_rows.append((min(highways[osm_id]), is_paved, probability))
        elif is_paved is not None:
            train_labels[min(highways[osm_id])].append(is_paved)
    all_train_labels = sum(train_labels.values(), [])
    baseline = fmean(
        (fmean(train_labels.get(kind, all_train_labels)) - is_paved) ** 2
        for kind, is_paved, _ in test_rows
    )
    assert (
        fmean((probability - is_paved) ** 2 for _, is_paved, probability in test_rows)
        <= baseline + 0.01
    )


@pytest.mark.parametrize(
    "name, origin",
    [("repair_invalid_polygons", "map"), ("repair_traced_polygons", "traced")],
)
def test_repaired_polygons_are_valid_and_include_all_self_intersecting_inputs(
    expected, result, origin
):
    rows = list(result.to_pandas().itertuples())
    self_intersecting_keys = {
        (name, osm_id)
        for name, dataset in expected.tables.datasets(origin=origin).items()
        for (layer, osm_id), feature in dataset.features().items()
        if layer == "polygon"
        and any(map(planar.crosses_itself, (*feature.rings, *feature.holes)))
    }
    assert self_intersecting_keys and self_intersecting_keys <= {
        (row.dataset, row.osm_id) for row in rows
    }
    for row in rows:
        rings = [
            [tuple(map(float, xy.split())) for xy in text.split(",")]
            for text in re.findall(r"\(([^()]+)\)", row.wkt)
        ]
        assert len(rings) == row.n_shells + row.n_holes
        assert all(
            ring[0] == ring[-1]
            and planar.ring_area(ring)
            and not planar.crosses_itself(ring)
            for ring in rings
        )
