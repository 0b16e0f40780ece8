"""Element and feature schemas, and the mapping between tags and columns."""

ELEMENT_TYPES = ("node", "way", "relation")
LAYERS = ("point", "line", "polygon")
LEVELS = ("region", "country", "province")

# Geometry is planar longitude/latitude, nested as piece -> ring -> vertex. A line piece is a single linestring;
# a polygon piece is a shell followed by its holes.
RING_TYPE = "array<struct<x:double,y:double>>"
PIECES_TYPE = f"array<array<{RING_TYPE}>>"
GEOM_TYPE = f"struct<kind:string,pieces:{PIECES_TYPE}>"

ELEMENT_FIELDS = {
    "id": "bigint",
    "version": "int",
    "edited_at": "timestamp",
    "uid": "bigint",
    "lon": "double",
    "lat": "double",
    "nodes": "array<bigint>",
    "members": "array<struct<type:string,ref:bigint,role:string>>",
    "tags": "map<string,string>",
}
_TYPE_SPECIFIC_FIELDS = {
    "node": ("lon", "lat"),
    "way": ("nodes",),
    "relation": ("members",),
}

# OpenStreetMap tag keys stored as dedicated columns, in column order.
TAG_NAMES = tuple("""
    access addr:housename addr:housenumber addr:interpolation admin_level aerialway aeroway amenity area barrier
    bicycle brand bridge boundary building capital construction covered culvert cutting denomination disused ele
    embankment foot generator:source harbour highway historic horse intermittent junction landuse layer leisure lock
    man_made military motorcar name natural office oneway operator place poi population power power_source
    public_transport railway ref religion route service shop sport surface toll tourism tower:type tracktype tunnel
    water waterway wetland width wood
    """.split())
_POINT_ONLY_TAGS = {"capital", "ele", "poi"}
_NON_POINT_TAGS = {"tracktype"}

# Non-categorical (free-text or numeric) tags. Tagsets cannot filter on the _UNFILTERABLE sets, and the
# tag profile excludes UNPROFILED_TAGS.
_ADDRESS_TAGS = {"addr:housename", "addr:housenumber", "addr:interpolation"}
_UNFILTERABLE = _ADDRESS_TAGS | {
    "access",
    "brand",
    "layer",
    "name",
    "operator",
    "population",
    "width",
}
_UNFILTERABLE_ON_POINTS = _UNFILTERABLE | {"ele", "ref"}
UNPROFILED_TAGS = frozenset(
    _ADDRESS_TAGS | {"layer", "name", "population", "ref", "width"}
)

NON_TAG_COLUMNS = frozenset(
    {"dataset", "geom_layer", "osm_id", "z_order", "way_area", "geom"}
)


def validate_choice(value: str, allowed, description: str) -> str:
    """Return ``value``, or raise ``ValueError`` if it is not in ``allowed``."""
    if value not in allowed:
        raise ValueError(
            f"unknown {description} {value!r}; expected one of {', '.join(allowed)}"
        )
    return value


def tag_column(name: str) -> str:
    """Return the column name for a tag, replacing ``:`` with ``_``."""
    return name.replace(":", "_")


_COLUMN_TO_TAG = {tag_column(name): name for name in TAG_NAMES}


def tag_name(column: str) -> str:
    """Return the tag name for a column. User-added columns have the same name as their tag."""
    return _COLUMN_TO_TAG.get(column, column)


def layer_tags(layer: str) -> list[str]:
    """Return the names of the tags stored as columns in a layer, in column order."""
    excluded_tags = (
        _NON_POINT_TAGS
        if validate_choice(layer, LAYERS, "layer") == "point"
        else _POINT_ONLY_TAGS
    )
    return [name for name in TAG_NAMES if name not in excluded_tags]


def filterable_tags(layer: str) -> list[str]:
    """Return the names of the tags that a tagset can filter on in a layer."""
    excluded_tags = _UNFILTERABLE_ON_POINTS if layer == "point" else _UNFILTERABLE
    return [name for name in layer_tags(layer) if name not in excluded_tags]


def profiled_tags(layer: str) -> list[str]:
    """Return the names of a layer's categorical tags."""
    return [name for name in layer_tags(layer) if name not in UNPROFILED_TAGS]


def layer_fields(layer: str) -> dict[str, str]:
    """Return the ordered column names and types of a feature layer."""
    tag_fields = {tag_column(name): "string" for name in layer_tags(layer)}
    area_field = {} if layer == "point" else {"way_area": "double"}
    return {
        "osm_id": "bigint",
        "dataset": "string",
        **tag_fields,
        "z_order": "int",
        **area_field,
        "geom": GEOM_TYPE,
    }


def feature_fields() -> dict[str, str]:
    """Return the ordered column names and types of the union of all three layers."""
    tag_fields = {tag_column(name): "string" for name in TAG_NAMES}
    return {
        "osm_id": "bigint",
        "dataset": "string",
        **tag_fields,
        "z_order": "int",
        "way_area": "double",
        "geom": GEOM_TYPE,
    }


def element_fields(element_type: str) -> dict[str, str]:
    """Return the ordered column names and types of an element type's table."""
    names = (
        "id",
        "version",
        "edited_at",
        "uid",
        *_TYPE_SPECIFIC_FIELDS[element_type],
        "tags",
    )
    return {"dataset": "string", **{name: ELEMENT_FIELDS[name] for name in names}}


def ddl(fields: dict[str, str]) -> str:
    """Build a Spark DDL schema string from column names and types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
