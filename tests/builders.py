"""Builders for the small synthetic input tables and files used in tests."""

import gzip
import zlib
from datetime import UTC, datetime
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq

from mapslice.runtime import arrow_schema
from mapslice.sources.tables import SCHEMAS

NOON = datetime(2021, 3, 1, 12, tzinfo=UTC)

_DEFAULTS = {
    "dataset": "d",
    "version": 1,
    "edited_at": NOON,
    "landed_at": NOON,
    "fetched_at": NOON,
}


def write_tables(folder, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet; omitted tables are empty. Requires an active SparkSession."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = [_DEFAULTS | row for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema(schema)), folder / f"{name}.parquet"
        )
    return str(folder)


def geom(kind: str, *parts) -> dict:
    return {
        "kind": kind,
        "pieces": [
            [[{"x": x, "y": y} for x, y in ring] for ring in part] for part in parts
        ],
    }


def box(west, south, east, north) -> list:
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def point(osm_id, x, y, **columns) -> dict:
    return {"osm_id": osm_id, "geom": geom("point", [[(x, y)]]), **columns}


def line(osm_id, *linestrings, **columns) -> dict:
    return {
        "osm_id": osm_id,
        "geom": geom("line", *([linestring] for linestring in linestrings)),
        **columns,
    }


def polygon(osm_id, *parts, **columns) -> dict:
    return {"osm_id": osm_id, "geom": geom("polygon", *parts), **columns}


def boundary(boundary_id, level, name, *parts, country=None) -> dict:
    members = [geom("polygon", part) for part in parts]
    return {
        "boundary_id": boundary_id,
        "area_level": level,
        "name": name,
        "country": country,
        "the_geom": members,
    }


def node(node_id, lon, lat, **tags) -> dict:
    return {
        "element_type": "node",
        "id": node_id,
        "lon": lon,
        "lat": lat,
        "tags": list(tags.items()),
    }


def way(way_id, node_ids, **tags) -> dict:
    return {
        "element_type": "way",
        "id": way_id,
        "nodes": list(node_ids),
        "tags": list(tags.items()),
    }


def relation(relation_id, members: str, **tags) -> dict:
    """Build a relation element. ``members`` lists type-prefixed IDs, e.g. ``"w10 n1 r2"``."""
    types = {"n": "node", "w": "way", "r": "relation"}
    parsed_members = [
        {"type": types[member[0]], "ref": int(member[1:]), "role": ""}
        for member in members.split()
    ]
    return {
        "element_type": "relation",
        "id": relation_id,
        "members": parsed_members,
        "tags": list(tags.items()),
    }


def element_tables(*elements: dict) -> dict[str, list[dict]]:
    return {
        f"map_{kind}s": [e for e in elements if e["element_type"] == kind]
        for kind in ("node", "way", "relation")
    }


def _encode_varint(value: int) -> bytes:
    value %= 2**64
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _encode_zigzag(value: int) -> int:
    return 2 * value if value >= 0 else -2 * value - 1


def _encode_packed(values) -> bytes:
    return b"".join(map(_encode_varint, values))


def _encode_deltas(values) -> bytes:
    return _encode_packed(
        _encode_zigzag(current - previous)
        for previous, current in pairwise([0, *values])
    )


def _encode_message(*fields: tuple) -> bytes:
    return b"".join(
        (
            _encode_varint(8 * field_number) + _encode_varint(value)
            if isinstance(value, int)
            else _encode_varint(8 * field_number + 2)
            + _encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


def pbf_block(block_type: bytes, content: bytes, compress: bool = True) -> bytes:
    blob = (
        _encode_message((2, len(content)), (3, zlib.compress(content)))
        if compress
        else _encode_message((1, content))
    )
    header = _encode_message((1, block_type), (3, len(blob)))
    return len(header).to_bytes(4) + header + blob


def snapshot(
    *blocks: list[dict],
    dense: bool = True,
    compress: bool = True,
    needs: bytes = b"DenseNodes",
) -> bytes:
    """Build a PBF file with one data block per element list. Coordinates are relative to a negative lat/lon offset."""
    offset = -5_000_000_000
    timestamp = int(NOON.timestamp())

    def encode_block(elements: list[dict]) -> bytes:
        string_ids = {"": 0}

        def intern_string(text: str) -> int:
            return string_ids.setdefault(text, len(string_ids))

        def quantize(degrees: float) -> int:
            return (round(degrees * 1e9) - offset) // 100

        def encode_element(e: dict, element_id: int, *extra_fields: tuple) -> bytes:
            keys, values = (
                _encode_packed(intern_string(tag[i]) for tag in e["tags"])
                for i in (0, 1)
            )
            return _encode_message(
                (1, element_id),
                (2, keys),
                (3, values),
                (4, _encode_message((1, 1), (2, timestamp), (4, e.get("uid", 0)))),
                *extra_fields,
            )

        nodes, ways, relations = element_tables(*elements).values()
        dense_info = (
            (1, _encode_packed([1] * len(nodes))),
            (2, _encode_deltas([timestamp] * len(nodes))),
            (4, _encode_deltas(n.get("uid", 0) for n in nodes)),
        )
        dense_nodes = _encode_message(
            (1, _encode_deltas(n["id"] for n in nodes)),
            (5, _encode_message(*dense_info)),
            *(
                (field, _encode_deltas(quantize(n[axis]) for n in nodes))
                for field, axis in ((8, "lat"), (9, "lon"))
            ),
            (
                10,
                _encode_packed(
                    intern_string(text)
                    for n in nodes
                    for text in (*sum(n["tags"], ()), "")
                ),
            ),
        )
        plain_nodes = [
            (
                1,
                encode_element(
                    n,
                    _encode_zigzag(n["id"]),
                    (8, _encode_zigzag(quantize(n["lat"]))),
                    (9, _encode_zigzag(quantize(n["lon"]))),
                ),
            )
            for n in nodes
        ]
        groups = [
            [(2, dense_nodes)] if dense else plain_nodes,
            [
                (3, encode_element(w, w["id"], (8, _encode_deltas(w["nodes"]))))
                for w in ways
            ],
            [],
        ]
        for r in relations:
            roles = _encode_packed(intern_string(m["role"]) for m in r["members"])
            refs = _encode_deltas(m["ref"] for m in r["members"])
            types = _encode_packed("nwr".index(m["type"][0]) for m in r["members"])
            groups[2].append(
                (4, encode_element(r, r["id"], (8, roles), (9, refs), (10, types)))
            )
        string_table = _encode_message(*((1, text.encode()) for text in string_ids))
        return _encode_message(
            (1, string_table),
            *((2, _encode_message(*group)) for group in groups),
            (19, offset),
            (20, offset),
        )

    header = pbf_block(
        b"OSMHeader", _encode_message((4, b"OsmSchema-V0.6"), (4, needs))
    )
    return header + b"".join(
        pbf_block(b"OSMData", encode_block(elements), compress) for elements in blocks
    )


def diff(body: str = "") -> bytes:
    return gzip.compress(
        f'<?xml version="1.0"?><osmChange version="0.6">{body}</osmChange>'.encode()
    )


def landed(area: str, seq: int | None, content: bytes, **columns) -> dict:
    suffix = (
        "-latest.osm.pbf"
        if seq is None
        else f"-updates/{seq:011,}.osc.gz".replace(",", "/")
    )
    return {"path": area + suffix, "area": area, "content": content, **columns}


def index_page(area: str, seq: int) -> dict:
    folder, _, name = f"{seq:011,}".replace(",", "/").rpartition("/")
    return {
        "url": f"https://maps.example/{area}-updates/{folder}/",
        "area": area,
        "html": f'<a href="{name}.osc.gz">',
    }
