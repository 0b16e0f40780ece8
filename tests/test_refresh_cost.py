"""Query plan tests for the number of shuffles in a refresh and the sorting of way nodes during assembly."""

import re

from mapslice.jobs.refresh import refresh_archives
from mapslice.operators import assemble
from mapslice.plans import inputs
from mapslice.sources.tables import read_elements, read_features
from tests.builders import boundary, box, element_tables, node, point, way, write_tables
from tests.compare import assert_same_rows


def test_refresh_shuffles_and_stages_extract_geometry_once(
    spark, tmp_path, parquet_writes
):
    folder = write_tables(
        tmp_path / "in",
        boundaries=[
            boundary(n, "country", name, [box(0, 0, 4, 4)])
            for n, name in enumerate(("Land", "Twin"))
        ],
        layer_points=[
            point(1, 2, 2, name=name, dataset=dataset)
            for dataset, name in zip("def", "aab")
        ],
    )
    sources = read_features(spark, folder), inputs.boundaries(spark, folder)
    report_df = refresh_archives(
        *sources, str(tmp_path / "out"), str(tmp_path / "ledger"), "country"
    )
    expected = [
        (f"{stem}.sqlite.zip", "point", 0, 2, 2, 0, True) for stem in ("land", "twin")
    ]
    assert_same_rows(report_df.where("n_after > 0"), expected)
    (plan,) = [
        plan for columns, plan in parquet_writes if {"geom", "stem"} <= set(columns)
    ]
    assert len(re.findall(r"\) Exchange\nInput .*\bgeom#", plan)) == 1


def test_way_nodes_are_sorted_by_ref_and_aggregated_after_shuffle(
    spark, tmp_path, capsys
):
    folder = write_tables(
        tmp_path / "in",
        **element_tables(node(1, 0, 1), node(2, 2, 3), way(1, [2, 9, 1])),
    )
    nodes_df, ways_df, _ = read_elements(spark, folder)
    paths_df = assemble.way_paths(ways_df, nodes_df)
    paths_df.explain()
    plan = capsys.readouterr().out
    assert set(re.findall(r"Sort \[(\w+)#", plan)) == {"ref"}
    assert plan.index("partial_collect_list") < plan.index("Exchange")
    assert [tuple(vertex) for vertex in paths_df.first().path] == [(2, 3), (0, 1)]
