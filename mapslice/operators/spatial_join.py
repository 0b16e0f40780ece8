"""Spatial joins between features and the areas they intersect or are near.

Areas are tiled once (:class:`AreaIndex`). Nearly all features are much smaller than a cell and away from any
boundary, so one lookup of their centre cell resolves them without a shuffle or deduplication. The rest get an exact
geometry test: small features directly, and large ones tile by tile. The features are scanned once, and no row ever
carries a full area boundary.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnull,
    when,
)

from mapslice.functions import geometry
from mapslice.functions.identity import fingerprint
from mapslice.kernels import tile_pairs
from mapslice.operators import tiles
from mapslice.operators.area_index import (
    ALL_INSIDE,
    ANY_NEAR,
    CELL_SIZE,
    TILE_COLUMNS,
    AreaIndex,
    fits_raster_sql,
    next_power_of_two,
    raster_mask_sql,
)
from mapslice.runtime import hint_shuffle_join, stage, stage_with_metrics, union_all


class ResultColumn(NamedTuple):
    """A result column of :func:`relate`.

    ``if_clear`` is its value when the feature is inside the area and away from the boundary, as a SQL expression over
    ``has_area`` and the vertex count ``n_here``. ``merge`` is the aggregate function that combines values across cells.
    """

    name: str
    kind: str
    if_clear: str
    merge: str


@dataclass(frozen=True)
class SpatialMeasure:
    """A measure between a feature and an area, with the kernel that computes it where their edges are close."""

    kernel: Callable
    answers: tuple[ResultColumn, ...]

    def ask(self, *columns: str) -> Column:
        kernel = arrow_udf(
            self.kernel,
            ", ".join(f"{field.name} {field.kind}" for field in self.answers),
        )
        # The kernel is deterministic. Marking it nondeterministic stops Catalyst from inlining it into later filters.
        return kernel.asNondeterministic()(*map(expr, columns))


_MEETS = ResultColumn("meets", "boolean", "true", "max")
_SHARES_AREA = ResultColumn("shares_area", "boolean", "has_area", "max")
_N_INSIDE = ResultColumn("n_inside", "bigint", "n_here", "sum")
_DISTANCE = ResultColumn("distance", "double", "0D", "min")
CONTACT = SpatialMeasure(tile_pairs.contact, (_MEETS, _SHARES_AREA, _N_INSIDE))
CONTAINMENT = SpatialMeasure(
    tile_pairs.containment,
    (ResultColumn("escapes", "boolean", "false", "max"), _N_INSIDE),
)
DISTANCE_DEGREES = SpatialMeasure(tile_pairs.degrees_apart, (_DISTANCE,))
DISTANCE_METRES = SpatialMeasure(tile_pairs.metres_apart, (_DISTANCE,))


def locate_points(
    points: DataFrame, index: AreaIndex, x: str = "lon", y: str = "lat"
) -> DataFrame:
    """Join each point to the areas that cover it, adding the area key and an ``on_edge`` flag.

    This is stateless and uses only built-in expressions, so ``points`` may be a streaming DataFrame.
    """
    candidates = points.where(index.may_reach(x, y, x, y)).withColumn(
        "cell_size", index.cell_size
    )
    with_cells = tiles.with_cell(candidates, x, y).selectExpr(
        "*", f"{raster_mask_sql(x, y, x, y)} AS squares"
    )
    on_edge = tiles.on_outline_sql(x, y)
    matched = index.look_up(
        with_cells,
        where=f"{ALL_INSIDE} OR {ANY_NEAR} AND ({tiles.inside_sql(x, y)} OR {on_edge})",
    )
    return matched.select(
        *points.columns, index.key, expr(f"{ANY_NEAR} AND {on_edge} AS on_edge")
    )


def filter_by_bounds(features: DataFrame, index: AreaIndex) -> DataFrame:
    """Filter to rows whose bounding box intersects the index bounds. A stored ``bbox`` enables file skipping."""
    if "bbox" in features.columns:
        return features.where(
            index.may_reach(*(f"bbox.{side}" for side in geometry.BBOX_FIELDS))
        )
    return features.where(index.may_reach(*geometry.extent().values()))


def join_contacts(features: DataFrame, index: AreaIndex) -> DataFrame:
    """Join each feature to the areas it intersects, adding the area key, ``shares_area`` and ``n_inside``."""
    return relate(features, index, CONTACT).where("meets").drop("meets")


def join_nearby(features: DataFrame, index: AreaIndex) -> DataFrame:
    """Join each feature to the areas within the index radius, adding the area key and ``distance``.

    A polygon at exactly the radius is excluded because it would only touch the buffered area.
    """
    with_distance = relate(
        features, index, DISTANCE_METRES if index.margin.on_sphere else DISTANCE_DEGREES
    )
    distance = col("distance")
    return with_distance.where(
        (distance < index.radius)
        | ((distance == index.radius) & (col("geom_layer") != "polygon"))
    )


def join_areas(
    features: DataFrame, index: AreaIndex, keep_touching: bool = False
) -> DataFrame:
    """Join each feature, unclipped, to its matching areas, adding the area key.

    Points and lines match any area they intersect. Polygons must overlap its interior, otherwise a country's export
    would include all its neighbours. Set ``keep_touching`` to also keep polygons that only touch the boundary.
    """
    if index.radius:
        return join_nearby(features, index).drop("distance")
    contacts = join_contacts(features, index)
    matched = (
        contacts
        if keep_touching
        else contacts.where("shares_area OR geom_layer != 'polygon'")
    )
    return matched.drop("shares_area", "n_inside")


def join_areas_allow_invalid(features: DataFrame, index: AreaIndex) -> DataFrame:
    """Like :func:`join_areas`, but accept invalid polygons. A spike into an area does not count as overlap."""
    if index.radius:
        return join_areas(features, index)
    may_have_spikes = (col("geom_layer") == "polygon") & geometry.has_repeated_vertex()
    cleaned = features.withColumn("drawn", when(may_have_spikes, col("geom")))
    cleaned = cleaned.withColumn(
        "geom", when(isnull("drawn"), col("geom")).otherwise(geometry.remove_spikes())
    )
    return (
        join_areas(cleaned, index)
        .withColumn("geom", coalesce("drawn", "geom"))
        .drop("drawn")
    )


def anti_join_areas(features: DataFrame, index: AreaIndex) -> DataFrame:
    """Return the rows with no match in :func:`join_areas`. A first-vertex lookup eliminates most rows up front."""
    probes = features.withColumns(
        {"at": geometry.first_vertex(), "cell_size": index.cell_size}
    )
    probes = tiles.with_cell(probes, "at.x", "at.y").selectExpr(
        "*", f"{raster_mask_sql(*['at.x', 'at.y'] * 2)} AS squares"
    )
    candidates = index.look_up(probes, where=ALL_INSIDE, how="left_anti")
    candidates = stage(
        candidates.select(*features.columns, fingerprint(["geom"]).alias("shape")),
        "doubtful",
    )
    matched = join_areas(
        candidates.select("shape", "geom_layer", "geom"), index
    ).select("shape")
    return candidates.join(
        hint_shuffle_join(matched.distinct()), "shape", "left_anti"
    ).drop("shape")


def join_neighbours(
    areas: DataFrame, key: str, within: str, cell_size: float = CELL_SIZE
) -> DataFrame:
    """Return intersecting area pairs per ``within`` group, with ``shares_area`` and the smaller key as ``row_id``."""
    shapes = areas.selectExpr(
        within,
        f"{key} AS row_id",
        "geom",
        f"{next_power_of_two(cell_size)}D AS cell_size",
    )
    area_tiles = stage(tiles.tile_shapes(shapes, [within, "row_id"]), "area-tiles")
    pairs = _join_tiles(
        area_tiles,
        hint_shuffle_join(area_tiles.withColumnRenamed("row_id", key)),
        [within],
    ).where(f"row_id < {key}")
    return _aggregate_tile_results(pairs, CONTACT, [within, "row_id", key]).where(
        "meets"
    )


def relate(features: DataFrame, index: AreaIndex, measure: SpatialMeasure) -> DataFrame:
    """Join stacked features to their candidate areas, adding the area key and the result columns of ``measure``.

    If ``features`` already has the index key column, each row is compared only with that area.
    """
    join_keys = [index.key] if index.key in features.columns else []
    output_cols = [*features.columns, *([] if join_keys else [index.key])]
    is_interior = expr(ALL_INSIDE)
    classified, counts = stage_with_metrics(
        index.look_up(
            _place(features, index),
            join_keys,
            where=f"{ALL_INSIDE} OR {ANY_NEAR}",
            how="left",
        )
        .where("tile IS NOT NULL OR squares IS NULL")
        .select(
            *output_cols,
            is_interior.alias("is_settled"),
            when(~is_interior, col("tile")).alias("tile"),
            when(isnull("squares"), fingerprint(["geom"])).alias("row_id"),
        ),
        "classified",
        n_close=count("tile"),
        n_large=count("row_id"),
    )
    results = [
        classified.where("is_settled")
        .select(
            "*",
            geometry.n_vertices().alias("n_here"),
            expr("geom_layer = 'polygon' AS has_area"),
        )
        .select(
            *output_cols,
            *(expr(field.if_clear).alias(field.name) for field in measure.answers),
        )
    ]
    if counts["n_close"]:
        kernel_result = measure.ask(
            *TILE_COLUMNS, "geom.pieces", "geom_layer = 'polygon'"
        )
        results.append(
            classified.where("NOT is_settled")
            .withColumn("verdict", kernel_result)
            .select(*output_cols, "verdict.*")
        )
    if counts["n_large"]:
        large_features = classified.where("row_id IS NOT NULL").select(
            *features.columns, "row_id"
        )
        results.append(_relate_by_tiles(large_features, index, measure, join_keys))
    return union_all(results)


def _place(features: DataFrame, index: AreaIndex) -> DataFrame:
    """Filter to the index bounds, adding each feature's centre cell and, if it fits that raster, a ``squares`` mask."""
    with_centre = (
        # Using a generator instead of a projection stops Catalyst from inlining the bbox expression into every filter.
        features.select(
            "*",
            index.cell_size.alias("cell_size"),
            inline(array(geometry.bounding_box())),
        )
        .where(index.may_reach(*geometry.BBOX_FIELDS))
        .selectExpr("*", "(xmin + xmax) / 2 AS mid_x", "(ymin + ymax) / 2 AS mid_y")
    )
    mask_sql = f"if({fits_raster_sql(*geometry.BBOX_FIELDS)}, {raster_mask_sql(*geometry.BBOX_FIELDS)}, NULL) AS squares"
    return tiles.with_cell(with_centre, "mid_x", "mid_y").selectExpr("*", mask_sql)


def _relate_by_tiles(
    features: DataFrame, index: AreaIndex, measure: SpatialMeasure, join_keys: list[str]
) -> DataFrame:
    """Deduplicate geometries by ``row_id``, compute ``measure`` per tile and join the results back to every row."""
    shape_keys = ["row_id", *join_keys]
    shapes = features.select(
        *shape_keys, "geom", index.cell_size.alias("cell_size")
    ).dropDuplicates(shape_keys)
    feature_tiles = tiles.tile_shapes(shapes, shape_keys).where(
        col("grid_row").between(*index.grid_rows)
    )
    pairs = _join_tiles(*index.join_sides(feature_tiles, join_keys))
    return features.join(
        hint_shuffle_join(
            _aggregate_tile_results(pairs, measure, ["row_id", index.key])
        ),
        shape_keys,
    ).drop("row_id")


def _join_tiles(
    feature_tiles: DataFrame, area_tiles: DataFrame, join_keys: list[str]
) -> DataFrame:
    left = feature_tiles.withColumnsRenamed(
        {"first_col": "from_col", "last_col": "to_col", "tile": "own"}
    ).selectExpr(
        "*",
        "size(own.edges) = 0 OR own.edges[0].mark != 0 AS has_area",
        "size(filter(own.edges, e -> e.x1 >= own.west AND e.x1 < own.east AND e.y1 >= own.south AND e.y1 < own.north))"
        " AS n_here",
    )
    return (
        left.join(area_tiles, [*join_keys, "grid_row", "block"])
        .where("from_col <= last_col AND to_col >= first_col")
        .selectExpr("*", "size(tile.edges) > 0 AS is_close")
    )


def _aggregate_tile_results(
    pairs: DataFrame, measure: SpatialMeasure, keys: Sequence[str]
) -> DataFrame:
    """Compute ``measure`` for each tile pair and aggregate to one row per shape and area."""
    columns = [
        *TILE_COLUMNS,
        *(column.replace("tile.", "own.") for column in TILE_COLUMNS),
    ]
    aggregations = [
        expr(f"{merge}(if(is_close, verdict.{name}, {if_clear})) AS {name}")
        for name, _, if_clear, merge in measure.answers
    ]
    kernel_result = measure.ask(
        *(f"if(is_close, {column}, NULL)" for column in columns)
    )
    return pairs.withColumn("verdict", kernel_result).groupBy(*keys).agg(*aggregations)
