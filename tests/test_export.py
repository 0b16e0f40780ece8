"""Test exported files byte by byte against the format specifications rather than with the library's readers."""

import sqlite3
import struct
import zipfile
from contextlib import closing
from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import explode, lit, sequence

from mapslice import cli, files
from mapslice.jobs.export import (
    ExportOptions,
    export_all_areas,
    export_area,
    extract_area,
)
from mapslice.jobs.refresh import refresh_archives
from mapslice.plans import inputs
from mapslice.sinks import gis
from mapslice.sources.boundaries import BoundaryTable, read_boundaries
from mapslice.sources.gis import read_layers
from mapslice.sources.tables import read_features, read_table
from tests.brute_force.planar import mercator
from tests.builders import boundary, box, line, point, polygon, write_tables
from tests.compare import assert_same_rows

LONG_NAME = "x" + "é" * 200


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("export"),
        boundaries=[
            boundary(1, "province", "Vale", [box(0, 0, 4, 4)], country="Île d'Or"),
            boundary(2, "province", "vale", [box(4, 0, 8, 4)], country="Other"),
            boundary(3, "province", "Void", country="Other"),
            boundary(4, "province", "A-B", [box(0, 0, 4, 4)], country="Other"),
            boundary(5, "province", "AB", [box(0, 0, 4, 4)], country="Other"),
        ],
        layer_points=[
            point(1, 1, 2, name=LONG_NAME, shop="", z_order=-3, dataset=dataset)
            for dataset in ("d", "../e")
        ],
        layer_lines=[
            line(2, [(5, 1), (6, 1)], [(5, 2), (6, 2), (7, 3)], highway="primary")
        ],
        layer_polygons=[
            polygon(-(2**62) - 1, [box(0, 0, 3, 3), box(1, 1, 2, 2)], way_area=1.5)
        ],
    )


@pytest.fixture
def sources(spark, tables) -> tuple:
    return read_features(spark, tables), inputs.boundaries(spark, tables)


def all_files(directory) -> list[str]:
    return sorted(
        str(path.relative_to(directory))
        for path in directory.rglob("*")
        if path.is_file()
    )


def query_member(archive_path, member: str, statement: str) -> list[tuple]:
    with zipfile.ZipFile(archive_path) as archive, closing(
        sqlite3.connect(":memory:")
    ) as connection:
        connection.deserialize(archive.read(member))
        return connection.execute(statement).fetchall()


def metres(*points) -> list:
    return [
        pytest.approx(value, abs=1e-6)
        for lon_lat in points
        for value in mercator(lon_lat)
    ]


def test_shapefile_archive(sources, tmp_path):
    export_area(
        *sources,
        str(tmp_path),
        "vale",
        "province",
        "VAL_",
        "ÎLE D'OR",
        ExportOptions(file_format="shp"),
    )
    assert all_files(tmp_path) == ["île d'or/vale.shp.zip"]
    with zipfile.ZipFile(tmp_path / "île d'or" / "vale.shp.zip") as archive:
        members = {
            name.removeprefix("vale_"): archive.read(name)
            for name in archive.namelist()
        }
    assert members.keys() == {
        f"{layer}.{ext}"
        for layer in ("points", "lines", "polygons")
        for ext in ("shp", "shx", "dbf", "prj", "cpg")
    }
    assert len(members["lines.shp"]) == len(members["lines.shx"]) == 100

    shp = members["polygons.shp"]
    assert struct.unpack_from(">i20xi", shp) + struct.unpack_from("<2i", shp, 28) == (
        9994,
        len(shp) // 2,
        1000,
        5,
    )
    assert struct.unpack(">2i", members["polygons.shx"][100:]) == (
        50,
        (len(shp) - 108) // 2,
    )
    clockwise_shell = box(0, 0, 3, 3)[::-1]
    hole = box(1, 1, 2, 2)
    expected_record = [
        5,
        *metres((0, 0), (3, 3)),
        2,
        10,
        0,
        5,
        *metres(*clockwise_shell, *hole),
    ]
    assert list(struct.unpack("<i4d4i20d", shp[108:])) == expected_record

    dbf = members["points.dbf"]
    n_rows, header_bytes, record_bytes = struct.unpack_from("<I2H", dbf, 4)
    widths = {
        name.rstrip(b"\0").decode(): width
        for name, width in struct.iter_unpack("<11s5xB15x", dbf[32 : header_bytes - 1])
    }
    assert (n_rows, len(widths), len(dbf)) == (1, 69, header_bytes + record_bytes + 1)
    values = dict(
        zip(
            widths,
            struct.unpack(
                "x" + "".join(f"{n}s" for n in widths.values()), dbf[header_bytes:-1]
            ),
        )
    )
    truncated_and_padded = LONG_NAME[:127] + " "
    assert (values["name"].decode(), int(values["osm_id"]), int(values["z_order"])) == (
        truncated_and_padded,
        1,
        -3,
    )


def test_spatialite_batch_export(sources, tmp_path, caplog):
    (tmp_path / "other").mkdir()
    (tmp_path / "other" / "other_vale_notes.txt").write_text("not part of any export")
    export_all_areas(*sources, str(tmp_path), "province")
    assert all_files(tmp_path) == [
        "other/other_vale.sqlite.zip",
        "other/other_vale_notes.txt",
        "other/other_void.sqlite.zip",
        "île d'or/île-dor_vale.sqlite.zip",
    ]
    assert "'a-b' is not exported" in caplog.text
    assert (
        query_member(
            tmp_path / "other/other_void.sqlite.zip",
            "other_void_lines.sqlite",
            "SELECT * FROM lines",
        )
        == []
    )

    points_member = (
        tmp_path / "île d'or/île-dor_vale.sqlite.zip",
        "île-dor_vale_points.sqlite",
    )
    assert query_member(
        *points_member, "SELECT osm_id, name, shop, sport FROM points"
    ) == [(1, LONG_NAME, "", None)]
    metadata_query = "SELECT f_table_name, f_geometry_column, auth_srid FROM geometry_columns NATURAL JOIN spatial_ref_sys"
    assert query_member(*points_member, metadata_query) == [("points", "geom", 3857)]
    ((blob,),) = query_member(
        tmp_path / "other/other_vale.sqlite.zip",
        "other_vale_lines.sqlite",
        "SELECT geom FROM lines",
    )
    assert list(struct.unpack("<2Bi4dB2i B2i4d B2i6d B", blob)) == [
        *(0x00, 0x01, 3857, *metres((5, 1), (7, 3)), 0x7C, 5, 2),
        *(0x69, 2, 2, *metres((5, 1), (6, 1))),
        *(0x69, 2, 3, *metres((5, 2), (6, 2), (7, 3))),
        0xFE,
    ]


def test_failed_export_preserves_existing_archive_and_rerun_overwrites_it(
    sources, tables, tmp_path
):
    def fail(*_):
        raise OSError("disk full")

    (tmp_path / "all.sqlite.zip").write_text("old")
    with pytest.raises(Exception, match="disk full"):
        export_area(
            *sources,
            str(tmp_path),
            "all",
            "all",
            options=ExportOptions(
                file_format=replace(gis.FORMATS["sqlite"], write=fail)
            ),
        )
    assert [path.read_text() for path in tmp_path.iterdir()] == ["old"]

    cli.main(
        [
            "export",
            "all",
            "--tables",
            tables,
            "--out",
            str(tmp_path),
            "--stem",
            "all",
            "--tagset",
            "mainroads",
            "--keep-nulls",
        ]
    )
    assert query_member(
        tmp_path / "all.sqlite.zip", "all_lines.sqlite", "SELECT osm_id FROM lines"
    ) == [(2,)]
    assert (
        query_member(
            tmp_path / "all.sqlite.zip",
            "all_points.sqlite",
            "SELECT osm_id FROM points",
        )
        == []
    )


def test_extract_without_country_includes_all_matching_provinces(sources):
    actual = extract_area(*sources, "province", "vale").select("osm_id", "highway")
    assert_same_rows(actual, [(1, None), (2, "primary"), (-(2**62) - 1, None)])


def many_points(spark, input_dir: str, n_points: int):
    template = (
        read_features(spark, input_dir, ["point"])
        .where("dataset = 'd'")
        .withColumn("name", lit("x"))
    )
    return template.withColumn(
        "osm_id", explode(sequence(lit(1).cast("bigint"), lit(n_points)))
    ).repartition(8)


def shapefile_ids(archive: zipfile.ZipFile, stem: str) -> list[int]:
    """Return the OSM IDs in a point shapefile after checking that its .shp, .shx and .dbf files are consistent."""
    shp, shx, dbf = (archive.read(f"{stem}.{ext}") for ext in ("shp", "shx", "dbf"))
    n_rows, header_bytes, record_bytes = struct.unpack_from("<I2H", dbf, 4)
    assert list(struct.iter_unpack(">2i", shx[100:])) == [
        (50 + 14 * row, 10) for row in range(n_rows)
    ]
    assert list(struct.iter_unpack(">2i20x", shp[100:])) == [
        (row + 1, 10) for row in range(n_rows)
    ]
    assert [2 * struct.unpack_from(">i", content, 24)[0] for content in (shp, shx)] == [
        len(shp),
        len(shx),
    ]
    return [
        int(dbf[offset + 1 : offset + 21])
        for offset in range(header_bytes, len(dbf) - 1, record_bytes)
    ]


def test_large_export_writes_single_complete_archive(spark, tables, tmp_path):
    result = export_area(
        many_points(spark, tables, 510_000), None, str(tmp_path), "big", "all"
    )
    shapefile_options = ExportOptions(file_format="shp")
    export_area(
        many_points(spark, tables, 110_000),
        None,
        str(tmp_path),
        "big",
        "all",
        options=shapefile_options,
    )
    assert all_files(tmp_path) == ["big.shp.zip", "big.sqlite.zip"]
    count_query = (
        "SELECT count(*), count(DISTINCT osm_id), count(geom), count(name) FROM points"
    )
    assert query_member(
        tmp_path / "big.sqlite.zip", "big_points.sqlite", count_query
    ) == [(510_000,) * 4]
    expected = [("point", 510_000), ("line", 0), ("polygon", 0)]
    assert_same_rows(result.manifest.select("geom_layer", "n_features"), expected)
    with zipfile.ZipFile(tmp_path / "big.shp.zip") as archive:
        assert shapefile_ids(archive, "big_points") == list(range(1, 110_001))


def test_oversized_shapefile_is_split_into_parts_within_archive(spark, tmp_path):
    countries = [
        boundary(1, "country", "Big", [box(0, 0, 1, 1)]),
        boundary(2, "country", "Small", [box(2, 0, 3, 1)]),
    ]
    points = [
        point(osm_id, 0.5 if osm_id else 2.5, 0.5, name="x" * 200)
        for osm_id in range(101)
    ]
    input_dir = write_tables(tmp_path / "in", boundaries=countries, layer_points=points)
    out_dir = tmp_path / "out"
    options = ExportOptions(file_format=replace(gis.FORMATS["shp"], max_bytes=20_000))
    features = read_features(spark, input_dir)
    boundaries = inputs.boundaries(spark, input_dir)
    batch = export_all_areas(features, boundaries, str(out_dir), "country", options)
    assert all_files(out_dir) == ["big.shp.zip", "small.shp.zip"]
    with zipfile.ZipFile(out_dir / "big.shp.zip") as archive:
        parts = [
            name[:-4]
            for name in archive.namelist()
            if name.startswith("big_points") and name.endswith(".shp")
        ]
        assert (
            len(parts) > 1
            and max(member.file_size for member in archive.infolist()) <= 20_000
        )
        assert sorted(
            osm_id for part in parts for osm_id in shapefile_ids(archive, part)
        ) == list(range(1, 101))
    counts = batch.summary().where("n_features > 0").select("archive", "n_features")
    assert_same_rows(counts, [("big.shp.zip", 100), ("small.shp.zip", 1)])


def test_each_archive_layer_is_written_by_separate_task(sources, tmp_path):
    def write_task_id(file) -> int:
        with file.create(file.name, 20) as stream:
            stream.write(str(TaskContext.get().taskAttemptId()).encode())
        return sum(len(rows) for rows, _ in file.rows)

    options = ExportOptions(
        file_format=replace(gis.FORMATS["sqlite"], write=write_task_id)
    )
    export_area(*sources, str(tmp_path), "all", "all", options=options)
    with zipfile.ZipFile(tmp_path / "all.sqlite.zip") as archive:
        assert len({archive.read(name) for name in archive.namelist()}) == 3


def test_duplicate_rows_are_distributed_across_part_files(spark, tmp_path):
    rows = [point(1, 0, 0, dataset="../e")] * 100 + [point(None, 0, 0)]
    features = read_features(spark, write_tables(tmp_path / "in", layer_points=rows))
    out_dir = tmp_path / "out"
    manifest = gis.write_layers(
        features, str(out_dir), replace(gis.FORMATS["shp"], max_bytes=8000)
    ).manifest
    assert {"d/polygons.shp", "%2E%2E%2Fe/points.shp"} <= set(all_files(out_dir))
    assert max((out_dir / name).stat().st_size for name in all_files(out_dir)) <= 8000
    assert_same_rows(
        read_layers(manifest, str(out_dir)).groupBy("dataset", "osm_id").count(),
        [("../e", 1, 100)],
    )


def test_commit_is_idempotent_but_raises_if_staged_file_is_lost(tmp_path):
    staging_path = str(tmp_path / "draft")
    target_path = str(tmp_path / "target")
    files.write_bytes(staging_path, b"new")
    n_bytes, mtime = files.stat_file(staging_path)
    for _ in range(2):
        files.commit_file(staging_path, target_path, n_bytes, mtime)
    for mismatched_args in (
        (str(tmp_path / "other"), n_bytes, mtime),
        (target_path, n_bytes, mtime + 1),
        (target_path, 4, mtime),
    ):
        with pytest.raises(FileNotFoundError):
            files.commit_file(staging_path, *mismatched_args)


def test_exports_provinces_with_string_ids_and_no_country_field(
    spark, tables, tmp_path
):
    provinces = read_table(spark, tables, "boundaries").selectExpr(
        "'X-' || name AS code", "name", "the_geom"
    )
    boundaries = read_boundaries(
        {"province": BoundaryTable(provinces.union(provinces), id_field="code")}
    )
    summary = export_all_areas(
        read_features(spark, tables), boundaries, str(tmp_path), "province"
    ).summary()
    assert all_files(tmp_path) == ["vale.sqlite.zip", "void.sqlite.zip"]
    assert_same_rows(
        summary.groupBy("archive").sum("n_features"),
        [("vale.sqlite.zip", 3), ("void.sqlite.zip", 0)],
    )
    with pytest.raises(ValueError, match="contry"):
        BoundaryTable(provinces, country_field="contry")


def test_refresh_only_rewrites_stale_or_corrupt_archives(sources, tmp_path):
    features, provinces = sources

    def refresh(current_features) -> list[tuple]:
        report = refresh_archives(
            current_features,
            provinces,
            str(tmp_path / "out"),
            str(tmp_path / "ledger"),
            "province",
        )
        return sorted(
            map(
                tuple,
                report.where("rewritten")
                .groupBy("archive")
                .sum("n_added", "n_removed")
                .collect(),
            )
        )

    assert len(refresh(features)) == 3
    original_mtime = (
        (tmp_path / "out/île d'or/île-dor_vale.sqlite.zip").stat().st_mtime_ns
    )
    (tmp_path / "out/other/other_void.sqlite.zip").write_text("cut off")
    remaining = features.where("osm_id != 2")
    assert refresh(remaining) == [
        ("other/other_vale.sqlite.zip", 0, 1),
        ("other/other_void.sqlite.zip", 0, 0),
    ]
    lines_member = (
        tmp_path / "out/other/other_vale.sqlite.zip",
        "other_vale_lines.sqlite",
    )
    assert query_member(*lines_member, "SELECT * FROM lines") == []
    assert refresh(remaining) == []
    assert (
        tmp_path / "out/île d'or/île-dor_vale.sqlite.zip"
    ).stat().st_mtime_ns == original_mtime


@pytest.mark.parametrize(
    "options", [{"file_format": "geojson"}, {"radius": -0.1}, {"unit": "miles"}]
)
def test_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        ExportOptions(**options)


@pytest.mark.parametrize(
    "request_",
    [
        ("x", "countries", "a"),
        ("../x", "all"),
        ("x", "country"),
        ("x", "province", "a", ".."),
    ],
)
def test_rejects_invalid_requests(sources, tmp_path, request_):
    with pytest.raises(ValueError):
        export_area(*sources, str(tmp_path), *request_)
