"""Reference parsers that decode snapshots and diffs one element at a time, returning ``None`` for unreadable files."""

import gzip
import zlib
from collections import defaultdict
from datetime import UTC, datetime
from io import BytesIO
from itertools import accumulate
from xml.dom import minidom
from xml.parsers.expat import ExpatError

TYPES = ("node", "way", "relation")


def _read_exact(stream: BytesIO, size: int) -> bytes:
    if len(content := stream.read(size)) < size:
        raise EOFError
    return content


def _read_varint(stream: BytesIO) -> int:
    byte = _read_exact(stream, 1)[0]
    return byte if byte < 128 else byte - 128 + 128 * _read_varint(stream)


def _parse_message(content: bytes) -> dict[int, list]:
    stream = BytesIO(content)
    fields = defaultdict(list)
    while stream.tell() < len(content):
        key = _read_varint(stream)
        value = _read_varint(stream)
        fields[key // 8].append(_read_exact(stream, value) if key % 8 == 2 else value)
    return fields


def _decode_packed(parts: list[bytes]) -> list[int]:
    stream, values = BytesIO(b"".join(parts)), []
    while stream.tell() < len(stream.getbuffer()):
        values.append(_read_varint(stream))
    return values


def _decode_deltas(parts: list[bytes]) -> list[int]:
    return list(
        accumulate(-(n + 1) // 2 if n % 2 else n // 2 for n in _decode_packed(parts))
    )


def _decode_block(block: dict):
    string_table = [entry.decode() for entry in _parse_message(block[1][0])[1]]
    granularity = (block[17] or [100])[0]
    date_granularity = (block[18] or [1000])[0]

    def build_element(
        element_type, element_id, version, timestamp, uid, tags, **extra_fields
    ):
        edited_at = datetime.fromtimestamp(timestamp * date_granularity / 1000, UTC)
        return dict(
            element_type=element_type,
            id=element_id,
            version=version,
            edited_at=edited_at,
            uid=uid or None,
            tags=tags,
            **extra_fields,
        )

    def to_degrees(value: int, offset: list[int]) -> float:
        return (
            ((offset or [0])[0] + 2**63) % 2**64 - 2**63 + granularity * value
        ) / 10**9

    for group in map(_parse_message, block[2]):
        for dense in map(_parse_message, group[2]):
            info = _parse_message(dense[5][0])
            keys_vals = iter(_decode_packed(dense[10]))
            columns = (
                _decode_deltas(dense[1]),
                _decode_packed(info[1]),
                *map(_decode_deltas, (info[2], info[4], dense[8], dense[9])),
            )
            for *metadata, lat, lon in zip(*columns):
                tags = {}
                while key := next(keys_vals, 0):
                    tags[string_table[key]] = string_table[next(keys_vals)]
                yield build_element(
                    "node",
                    *metadata,
                    tags,
                    lon=to_degrees(lon, block[20]),
                    lat=to_degrees(lat, block[19]),
                )
        for element_type, field_number in (("way", 3), ("relation", 4)):
            for message in map(_parse_message, group[field_number]):
                info = _parse_message(message[4][0])
                tags = {
                    string_table[key]: string_table[value]
                    for key, value in zip(
                        _decode_packed(message[2]), _decode_packed(message[3])
                    )
                }
                members = zip(
                    _decode_packed(message[10]),
                    _decode_deltas(message[9]),
                    _decode_packed(message[8]),
                )
                list_fields = (
                    {"nodes": _decode_deltas(message[8])}
                    if element_type == "way"
                    else {}
                )
                list_fields["members"] = [
                    {"type": TYPES[t], "ref": ref, "role": string_table[role]}
                    for t, ref, role in members
                ]
                yield build_element(
                    element_type,
                    message[1][0],
                    info[1][0],
                    info[2][0],
                    (info[4] or [0])[0],
                    tags,
                    **list_fields,
                )


def read_snapshot(content: bytes) -> list[dict] | None:
    stream, elements = BytesIO(content), []
    try:
        while stream.tell() < max(len(content), 1):
            header = _parse_message(
                _read_exact(stream, int.from_bytes(_read_exact(stream, 4)))
            )
            blob = _parse_message(_read_exact(stream, header[3][0]))
            if header[1] == [b"OSMData"]:
                elements += _decode_block(
                    _parse_message(
                        blob[1][0] if blob[1] else zlib.decompress(blob[3][0])
                    )
                )
    except (EOFError, zlib.error):
        return None
    return elements


def read_diff(content: bytes) -> list[dict] | None:
    try:
        root = minidom.parseString(gzip.decompress(content)).documentElement
    except (EOFError, OSError, zlib.error, ExpatError):
        return None

    def parse_change(node) -> dict:
        def get_child_attributes(tag_name: str) -> list[dict]:
            return [
                dict(child.attributes.items())
                for child in node.getElementsByTagName(tag_name)
            ]

        attributes = dict(node.attributes.items())
        converters = {"id": int, "version": int, "uid": int, "lon": float, "lat": float}
        return {
            "op": node.parentNode.tagName,
            "element_type": node.tagName,
            **{
                name: convert(attributes[name]) if name in attributes else None
                for name, convert in converters.items()
            },
            "edited_at": datetime.strptime(
                attributes["timestamp"], "%Y-%m-%dT%H:%M:%S%z"
            ),
            "nodes": [int(child["ref"]) for child in get_child_attributes("nd")],
            "members": [
                {**child, "ref": int(child["ref"])}
                for child in get_child_attributes("member")
            ],
            "tags": {child["k"]: child["v"] for child in get_child_attributes("tag")},
        }

    return [
        parse_change(node)
        for node in root.getElementsByTagName("*")
        if node.tagName in TYPES
    ]
