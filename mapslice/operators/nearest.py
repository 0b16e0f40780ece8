"""Nearest-neighbour join from points to lines."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    sequence,
    shiftleft,
    when,
)

from mapslice.functions import geometry
from mapslice.operators import tiles
from mapslice.runtime import (
    run_concurrently,
    hint_shuffle_join,
    stage,
    stage_keys,
    stage_with_metrics,
    union_all,
)

TIE_TOLERANCE = 1e-12

_SPLIT_BITS = 3
_MIN_CELL_SIZE = 2.0**-22
_HALF_DIAGONAL = 0.71
_CELL_KEY = ["grid_row", "grid_col"]


def find_nearest_lines(
    points: DataFrame, lines: DataFrame, radius: float, max_per_cell: int = 256
) -> DataFrame:
    """Return the nearest ``line_id`` and its planar ``distance`` per ``point_id``, null if none is within ``radius``.

    Both inputs need ``osm_id`` and ``geom``. Ties within ``TIE_TOLERANCE`` of the minimum distance are broken by the
    lowest id. The search starts on grid cells about the size of the radius. A cell with more than ``max_per_cell``
    segments is subdivided instead of joined to its points, and subcells farther away than the best match so far are
    pruned. Dense areas such as cities therefore need a few extra iterations rather than a cross join of their points
    and segments.
    """
    if radius <= 0:
        raise ValueError(f"the radius must be positive, not {radius}")
    vertex = geometry.first_vertex()
    point_coords = points.select("osm_id", vertex["x"], vertex["y"]).toDF(
        "point_id", "x", "y"
    )
    segments = (
        lines.select("osm_id", explode(geometry.rings()).alias("ring"))
        .select(
            "osm_id",
            inline(
                F.slice(
                    geometry.ring_edges("ring"), 1, expr("greatest(size(ring) - 1, 1)")
                )
            ),
        )
        .groupBy("x1", "y1", "x2", "y2")
        .agg(F.min("osm_id").alias("line_id"))
    )
    point_coords, segments = run_concurrently(
        points.sparkSession,
        [
            lambda: stage(point_coords.distinct(), "points"),
            lambda: stage(segments, "segments"),
        ],
    )
    candidates = (
        _find_candidate_segments(
            point_coords.select("x", "y").distinct(), segments, radius, max_per_cell
        )
        .groupBy("x", "y", "line_id")
        .agg(F.min("distance").alias("distance"))
        .withColumn("least", F.min("distance").over(Window.partitionBy("x", "y")))
        .where(col("distance") <= col("least") + TIE_TOLERANCE)
    )
    matches = point_coords.join(stage_keys(candidates, "close"), ["x", "y"], "left")
    min_distances = matches.groupBy("point_id").agg(
        F.min(when(col("least") <= radius, col("least"))).alias("nearest")
    )
    return (
        matches.join(hint_shuffle_join(min_distances), "point_id")
        .groupBy("point_id", "nearest")
        .agg(
            F.min(
                when(col("distance") <= col("nearest") + TIE_TOLERANCE, col("line_id"))
            ).alias("line_id")
        )
        .selectExpr("point_id", "line_id", "nearest AS distance")
    )


def _find_candidate_segments(
    positions: DataFrame, segments: DataFrame, radius: float, max_per_cell: int
) -> DataFrame:
    """Return ``(x, y, line_id, distance)`` for a superset of the segments nearest to each position."""
    cell_size = 2.0 ** math.ceil(math.log2(radius))
    padded_radius = radius + 2 * TIE_TOLERANCE
    probes = positions.withColumn("bound", lit(float(radius)))
    for axis, cell in zip("yx", _CELL_KEY):
        cells = sequence(
            floor((col(axis) - padded_radius) / cell_size),
            floor((col(axis) + padded_radius) / cell_size),
        )
        probes = probes.withColumn(cell, explode(cells))
    cell_segments = tiles.explode_edge_cells(
        segments.withColumn("cell_size", lit(cell_size))
    )
    cell_segments = cell_segments.selectExpr(
        *_CELL_KEY, "struct(x1, y1, x2, y2) AS edge", "line_id"
    )
    distance = geometry.distance_to_edge(col("x"), col("y"), col("edge"))

    candidate_dfs, shift = [], 0
    while True:
        cell_stats = cell_segments.groupBy(_CELL_KEY).agg(
            count("*").alias("n_segments"), F.min("edge").alias("edge")
        )
        dy, dx = (
            f"greatest({c} * {cell_size}D - {a}, {a} - ({c} + 1) * {cell_size}D, 0D)"
            for a, c in zip("yx", _CELL_KEY)
        )
        needs_split = (col("n_segments") > max_per_cell) & (cell_size > _MIN_CELL_SIZE)
        probes, metrics = stage_with_metrics(
            probes.withColumnsRenamed(
                {"grid_row": "parent_row", "grid_col": "parent_col"}
            )
            .join(
                hint_shuffle_join(_with_parent_cell(cell_stats, shift)),
                ["parent_row", "parent_col"],
            )
            .withColumn(
                "bound",
                F.min(least("bound", distance)).over(Window.partitionBy("x", "y")),
            )
            .where(f"hypot({dx}, {dy}) <= bound + {2 * TIE_TOLERANCE}D")
            .select("x", "y", "bound", *_CELL_KEY, needs_split.alias("is_crowded")),
            "visits",
            n_crowded=count_if("is_crowded"),
        )
        pairs = (
            probes.where("NOT is_crowded")
            .join(hint_shuffle_join(cell_segments), _CELL_KEY)
            .withColumn("distance", distance)
        )
        candidate_dfs.append(
            pairs.where(f"distance <= bound + {2 * TIE_TOLERANCE}D").select(
                "x", "y", "line_id", "distance"
            )
        )
        if not metrics["n_crowded"]:
            return union_all(candidate_dfs)
        probes = probes.where("is_crowded").drop("is_crowded")
        cell_size, shift = cell_size / 2**_SPLIT_BITS, _SPLIT_BITS
        dense_cell_segments = cell_segments.join(
            hint_shuffle_join(probes.select(_CELL_KEY).distinct()),
            _CELL_KEY,
            "left_semi",
        )
        cell_segments = stage(_split_cells(dense_cell_segments, cell_size), "segments")


def _with_parent_cell(cells: DataFrame, shift: int) -> DataFrame:
    return cells.selectExpr(
        "*",
        f"shiftright(grid_row, {shift}) parent_row",
        f"shiftright(grid_col, {shift}) parent_col",
    )


def _split_cells(cell_segments: DataFrame, cell_size: float) -> DataFrame:
    """Subdivide each cell and assign its segments to the subcells they may intersect."""
    for cell in _CELL_KEY:
        first_subcell = shiftleft(cell, _SPLIT_BITS)
        cell_segments = cell_segments.withColumn(
            cell, explode(sequence(first_subcell, first_subcell + 2**_SPLIT_BITS - 1))
        )
    centre_y, centre_x = ((col(cell) + 0.5) * cell_size for cell in _CELL_KEY)
    return cell_segments.where(
        geometry.distance_to_edge(centre_x, centre_y, col("edge"))
        <= _HALF_DIAGONAL * cell_size
    )
