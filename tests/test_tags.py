"""Tests for tagsets, themes and tag profiling using handwritten rows."""

import csv
import json

import pytest

from mapslice.jobs.profile import profile_tags
from mapslice.operators import profile, surface
from mapslice.operators.layers import simplify_tag_columns
from mapslice.operators.ranking import number_rows
from mapslice.operators.tag_filter import (
    DOCUMENTED_MATCH_OPTIONS,
    MatchOptions,
    filter_by_tagset,
)
from mapslice.plans import catalog
from mapslice.sources.tables import discover_layers, read_features, read_layer
from mapslice.sources.tagsets import InvalidTagset, parse_tagset, preset, preset_names
from tests.builders import boundary, box, line, point, polygon, write_tables
from tests.compare import assert_same_rows, collect_rows

CHAIN = [(0, 0), (1, 1)]


@pytest.fixture(scope="module")
def features(spark, tmp_path_factory):
    lines = [
        line(1, CHAIN, highway="primary"),
        line(2, CHAIN, highway="Primary_link", disused="no"),
        line(3, CHAIN, highway="primary", disused="yes"),
        line(4, CHAIN, highway="footway"),
        line(5, CHAIN, surface="unpaved"),
        line(6, CHAIN, bridge="yes", railway="rail"),
        line(7, CHAIN, highway="trunk", railway="tram", disused="no"),
        line(8, CHAIN, shop="50% d'Été\n\\ ${x}"),
    ]
    return read_features(
        spark,
        write_tables(
            tmp_path_factory.mktemp("tags"),
            layer_lines=lines,
            layer_points=[point(9, 0, 0)],
        ),
    )


def kept(features_df, tagset, match_options=MatchOptions()) -> list[int]:
    return sorted(
        row.osm_id
        for row in filter_by_tagset(features_df, tagset, match_options)
        .select("osm_id")
        .collect()
    )


@pytest.mark.parametrize(
    ("name", "matching", "ids"),
    [
        ("roads", MatchOptions(), [1, 2, 3, 4, 7]),
        ("roads", MatchOptions(keep_nulls=True), [1, 2, 3, 4, 5, 7]),
        ("roads", MatchOptions(exclusions_win=True), [2]),
        ("roads", MatchOptions(keep_nulls=True, exclusions_win=True), [1, 2, 5]),
        ("mainroads", MatchOptions(), [2]),
        ("mainroads", MatchOptions(keep_nulls=True), [1, 2]),
    ],
)
def test_road_presets_respect_match_options(features, name, matching, ids):
    assert kept(features, preset(name), matching) == ids


@pytest.mark.parametrize(
    ("value", "ids"),
    [
        ("", [8]),
        ("D'éTÉ", [8]),
        ("5_\\%", [8]),
        ("5\\_", []),
        ("\\d'%\\\\", [8]),
        ("${x}", [8]),
        ("5.", []),
        ("x}\\", []),
    ],
)
def test_tag_values_match_as_case_insensitive_like_patterns(features, value, ids):
    assert (
        kept(
            features,
            parse_tagset(
                "t",
                json.dumps(
                    {"includeByValue": [{"tagName": "shop", "values": [value]}]}
                ),
            ),
        )
        == ids
    )


def test_tag_value_no_counts_as_present_unless_overridden(features):
    tagset = parse_tagset("t", '{"includeByPresence": ["disused"]}')
    assert (
        kept(features, tagset),
        kept(features, tagset, DOCUMENTED_MATCH_OPTIONS),
    ) == ([2, 3, 7], [3])


def test_layer_missing_all_included_tags_is_unfiltered_and_logs_warning(
    features, caplog
):
    assert kept(
        features, parse_tagset("tracks", '{"includeByPresence": ["tracktype"]}')
    ) == [9]
    assert "tracktype do not apply to point" in caplog.text


@pytest.mark.parametrize(
    "body",
    [
        "",
        "[]",
        '{"comment": NaN}',
        '{"includeByPresence": null}',
        '{"excludeByPresence": [1]}',
        '{"includeByValue": ["shop"]}',
        '{"includeByValue": [{"tagName": "shop", "values": []}]}',
        '{"includeByValue": [{"tagName": "shop", "values": "x"}]}',
        '{"excludeByValue": [{"values": ["x"]}]}',
    ],
)
def test_parse_tagset_rejects_invalid_input(body):
    with pytest.raises(InvalidTagset):
        parse_tagset("t", body)


def test_all_sixteen_presets_have_include_rules():
    assert [bool(preset(name).include) for name in preset_names()] == [True] * 16


def test_clean_numeric_tags_parses_numeric_strings(spark, tmp_path):
    populations = {
        " 12 ": 12.0,
        "1,234 567": 1234567.0,
        "1,23": None,
        "12\n": None,
        "١٢": None,
        "": None,
    }
    widths = {
        "-1,5": -1.5,
        "10 FT": 3.048,
        "2.5m": 2.5,
        "2  m": None,
        "3-4": None,
        "1.": None,
    }
    rows = [point(1, 0, 0, population=text) for text in populations] + [
        point(1, 0, 0, width=text) for text in widths
    ]
    cleaned_df = catalog()["clean_numeric_tags"](
        spark, write_tables(tmp_path, layer_points=rows)
    )
    assert_same_rows(
        cleaned_df.select("raw_value", "clean_value"), (populations | widths).items()
    )


def test_union_datasets_deduplicates_only_identical_features(spark, tmp_path):
    a, b, c, d, e = ((n, n) for n in range(5))
    rows = [
        line(1, [a, b], [c, d, e], dataset="west", shop="x"),
        line(1, [a, b], [c, d, e], dataset="east", shop="x"),
        line(1, [a, b, c], [d, e], dataset="east", shop="x"),
        line(1, [a, b], [c, d, e], dataset="east", sport="x"),
        line(1, [a, b], [c, d, e], dataset="east", shop="x", sport=""),
    ]
    union_df = catalog()["union_datasets"](
        spark, write_tables(tmp_path, layer_lines=rows)
    )
    assert_same_rows(
        union_df.select("n_rows", "datasets"), [(2, "east,west"), *[(1, "east")] * 3]
    )


def test_list_extracts_normalizes_names_and_rejects_invalid_or_colliding_ones(
    spark, tmp_path
):
    names = [
        "East & Horn",
        "Côte d'Orvey",
        "CÔTE D'ORVEY",
        "Kessa-Moru",
        "KessaMoru",
        "?!",
        None,
    ]
    rows = [boundary(index, "country", name) for index, name in enumerate(names)]
    rows += [
        boundary(10 + index, "province", "Vale", country=country)
        for index, country in enumerate(["Olm Darra", "..", "a/b", None])
    ]
    assert_same_rows(
        catalog()["list_extracts"](
            spark, write_tables(tmp_path, boundaries=rows)
        ).select("stem", "n_boundaries", "refused"),
        [
            ("east-and-horn", 1, False),
            ("côte-dorvey", 2, False),
            ("olm-darra_vale", 1, False),
            *[
                (stem, 1, True)
                for stem in ("kessamoru", "kessamoru", "", "_vale", "ab_vale")
            ],
        ],
    )


def test_classifies_landuse_and_natural_features(spark, tmp_path):
    square = [box(0, 0, 1, 1)]
    polygons = [
        polygon(1, square, landuse=" Farmland"),
        polygon(1, square, landuse=" Farmland", dataset="other"),
        polygon(2, square, landuse="forest"),
        polygon(3, square, boundary="national_park", natural="wood"),
        polygon(4, square, landuse="no", building="yes"),
    ]
    lines = [line(5, CHAIN, waterway="river"), line(6, CHAIN, landuse="farmland")]
    layers_df = catalog()["landuse_natural_layers"](
        spark, write_tables(tmp_path, layer_polygons=polygons, layer_lines=lines)
    )
    assert_same_rows(
        layers_df.select("osm_id", "theme", "feature_class"),
        [
            (1, "landuse", "farmland"),
            (2, "natural", "forest"),
            (3, "landuse", "national_park"),
            (3, "natural", "wood"),
            (5, "natural", "river"),
        ],
    )


def test_profile_csv_preserves_special_characters_and_extra_columns(spark, tmp_path):
    values = sorted(["", " lead", 'a "b"', "a,b", "line\nbreak", "é", "𝄞", "Ａ"])
    rows = [point(1, 0, 0, shop=value) for value in values * 2] + [
        point(None, 0, 0, shop="no id")
    ] * 2
    rows += [
        point(2, 0, 0, shop="split", dataset=dataset) for dataset in ("d", "e")
    ] + [point(3, 0, 0, shop="x", dataset="f")] * 2
    layers = discover_layers(spark, write_tables(tmp_path / "in", layer_points=rows))
    layers["point"] = layers["point"].selectExpr("*", "'potter' AS craft")
    cells_df = profile_tags(layers, str(tmp_path / "out"), datasets="d,e", threshold=2)

    with open(
        tmp_path / "out" / "point_tags_2.csv", newline="", encoding="utf-8"
    ) as csv_file:
        csv_rows = list(csv.DictReader(csv_file))
    assert [row["shop"] for row in csv_rows] == values
    assert (len(csv_rows[0]), csv_rows[0]["craft"], csv_rows[0]["tower:type"]) == (
        60,
        "potter",
        "",
    )
    assert (tmp_path / "out" / "line_tags_2.csv").read_text().count(",") == 56
    matrix_df = profile.tag_value_matrix(
        cells_df, "point", profile.profile_headers(layers)
    )
    assert [row.shop for row in matrix_df.orderBy("row_no").collect()] == values


def test_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(1000).selectExpr(
        "if(id < 900, 'hot', 'cold') AS tag", "-id AS value"
    )
    expected = [
        ("hot", -n, 900 - n) if n < 900 else ("cold", -n, 1000 - n) for n in range(1000)
    ]
    assert_same_rows(number_rows(skewed_df, ["tag"], ["value"], "row_no"), expected)


def test_holdout_labels_do_not_leak_into_surface_model(spark, tmp_path):
    def predict_paved_probabilities(subdir: str, holdout_surface: str) -> list[tuple]:
        road_tags = [
            ("primary", "asphalt"),
            ("track", "dirt"),
            ("track", "Paved "),
            ("primary", "concrete"),
        ]
        roads = [
            line(
                n,
                CHAIN,
                highway=road_tags[n % 4][0],
                surface=road_tags[n % 4][1] if n % 5 else holdout_surface,
            )
            for n in range(60)
        ]
        lines_df = read_layer(
            spark, write_tables(tmp_path / subdir, layer_lines=roads), "line"
        )
        return sorted(
            collect_rows(surface.predict_surface(lines_df).select("osm_id", "p_paved"))
        )

    baseline = predict_paved_probabilities("first", "asphalt")
    assert baseline[0][1] > baseline[1][1]
    assert_same_rows(baseline, predict_paved_probabilities("second", "sand"))


def test_simplify_tag_columns_drops_poi_and_casts_only_flags_to_boolean(features):
    input_dtypes = dict(features.dtypes)
    output_dtypes = dict(simplify_tag_columns(features).dtypes)
    flag_dtypes = dict.fromkeys(("culvert", "lock", "intermittent", "toll"), "boolean")
    assert (
        output_dtypes
        == {name: dtype for name, dtype in input_dtypes.items() if name != "poi"}
        | flag_dtypes
    )
