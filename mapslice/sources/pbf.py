"""Decode the blocks in a byte range of an OSM PBF file to Arrow.

Each block holds a few thousand elements and is self-contained, so a file can be split at any offset. Decoding is
vectorized with numpy across the elements of a block.
"""

import lzma
import re
import zlib
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from mapslice import schema
from mapslice.kernels.arrays import (
    build_list_array,
    offsets,
    parent_indices,
    concat_ranges,
    build_struct_array,
)

DECODE_ERRORS = (
    ValueError,
    LookupError,
    TypeError,
    OverflowError,
    zlib.error,
    lzma.LZMAError,
)

_MAX_HEADER_BYTES, _MAX_BLOCK_BYTES = 64 << 10, 32 << 20
_SUPPORTED_FEATURES = {b"OsmSchema-V0.6", b"DenseNodes"}
# Signature at the start of a data block: the header's length, its type, and the key of its next field.
_BLOCK_START, _BLOCK_START_BYTES = (
    re.compile(rb"\x00\x00..\x0a\x07OSMData[\x12\x18]", re.DOTALL),
    14,
)
_SEARCH_BYTES = 1 << 20
_VARINT, _DELIMITED = 0, 2
_FIXED_BYTES = {1: 8, 5: 4}

# Protobuf field numbers. Nodes, dense nodes, ways and relations use the same numbers where possible.
_HEADER = SimpleNamespace(type=1, datasize=3, required_features=4)
_BLOB = SimpleNamespace(raw=1, zlib=3, lzma=4)
_BLOCK = SimpleNamespace(
    strings=1,
    group=2,
    granularity=17,
    date_granularity=18,
    lat_offset=19,
    lon_offset=20,
)
_GROUP = SimpleNamespace(node=1, dense=2, way=3, relation=4)
_ELEMENT = SimpleNamespace(
    id=1, keys=2, values=3, info=4, dense_info=5, lat=8, lon=9, keys_values=10
)
_LIST = SimpleNamespace(nodes=8, roles=8, member_ids=9, member_types=10)
_INFO = SimpleNamespace(version=1, timestamp=2, uid=4)
_BLOCK_DEFAULTS = {
    _BLOCK.granularity: 100,
    _BLOCK.date_granularity: 1000,
    _BLOCK.lat_offset: 0,
    _BLOCK.lon_offset: 0,
}


def decode_range(stream: pa.NativeFile, start: int, end: int) -> Iterator[dict]:
    """Yield columnar batches of elements for a byte range, aligning ``start`` and ``end`` to the next block signature.

    Adjacent ranges therefore partition a file's blocks without scanning each other's bytes, and together they
    traverse its chain of headers from the first byte to the last.
    """
    size = stream.size()
    if not size:
        raise ValueError("the file is empty")
    pos = start and _find_next_block(stream, start, end)
    while pos < size and not (
        pos >= end and _BLOCK_START.match(stream.read_at(_BLOCK_START_BYTES, pos))
    ):
        blob_start = pos + 4 + int.from_bytes(stream.read_at(4, pos), "big")
        if blob_start > min(size, pos + _MAX_HEADER_BYTES):
            raise ValueError(f"no block header at byte {pos}")
        header = dict(_iter_fields(stream.read_at(blob_start - pos - 4, pos + 4)))
        block_type = header[_HEADER.type]
        length = header[_HEADER.datasize]
        if not 0 <= length <= min(size - blob_start, _MAX_BLOCK_BYTES):
            raise ValueError(f"the block at byte {pos} is cut off")
        if block_type == b"OSMHeader":
            _check_features(_decompress_blob(stream.read_at(length, blob_start)))
        elif pos == 0:
            raise ValueError("the file header is missing")
        elif block_type == b"OSMData":
            yield from _decode_block(
                _decompress_blob(stream.read_at(length, blob_start))
            )
        pos = blob_start + length


def _find_next_block(stream: pa.NativeFile, start: int, end: int) -> int:
    """Return the offset of the first data block from ``start``, or one at or past ``end`` if the range has none."""
    for pos in range(start, min(end, stream.size()), _SEARCH_BYTES):
        if match := _BLOCK_START.search(
            stream.read_at(_SEARCH_BYTES + _BLOCK_START_BYTES, pos)
        ):
            return pos + match.start()
    return stream.size()


def _check_features(header: bytes) -> None:
    if (
        unknown := {
            value
            for field, value in _iter_fields(header)
            if field == _HEADER.required_features
        }
        - _SUPPORTED_FEATURES
    ):
        raise ValueError(f"unsupported features {sorted(unknown)}")


def _decode_block(block: bytes) -> Iterator[dict]:
    """Yield a columnar batch for each group of elements in a block."""
    fields = list(_iter_fields(block))
    settings = _BLOCK_DEFAULTS | dict(fields)
    strings = pa.array(
        [text for _, text in _iter_fields(settings[_BLOCK.strings])], pa.binary()
    ).cast(pa.string())
    for group in (value for field, value in fields if field == _BLOCK.group):
        messages_by_field: dict[int, list[bytes]] = {}
        for field, message in _iter_fields(group):
            messages_by_field.setdefault(field, []).append(message)
        batches = [
            _decode_dense_nodes(message, strings)
            for message in messages_by_field.get(_GROUP.dense, [])
        ]
        for kind in schema.ELEMENT_TYPES:
            if messages := messages_by_field.get(getattr(_GROUP, kind)):
                batches.append(_decode_elements(kind, _Messages.of(messages), strings))
        for columns in batches:
            for axis, offset_field in (
                ("lat", _BLOCK.lat_offset),
                ("lon", _BLOCK.lon_offset),
            ):
                if axis in columns:
                    columns[axis] = (
                        settings[offset_field]
                        + settings[_BLOCK.granularity] * columns[axis]
                    ) / 1e9
            micros = columns["edited_at"] * settings[_BLOCK.date_granularity] * 1000
            yield {
                **columns,
                "version": pa.array(columns["version"], mask=columns["version"] <= 0),
                "edited_at": pa.array(
                    micros, pa.timestamp("us", "UTC"), mask=micros == 0
                ),
                "uid": pa.array(columns["uid"], mask=columns["uid"] == 0),
            }


def _decode_dense_nodes(message: bytes, strings: pa.Array) -> dict:
    dense = dict(_iter_fields(message))
    info = dict(_iter_fields(dense.get(_ELEMENT.dense_info, b"")))

    def unpack(packed: bytes) -> np.ndarray:
        return _decode_varints(np.frombuffer(packed, np.uint8))

    deltas = (
        unpack(dense.get(field, b""))
        for field in (_ELEMENT.id, _ELEMENT.lat, _ELEMENT.lon)
    )
    ids, lat, lon = (np.cumsum(_decode_zigzag(column)) for column in deltas)
    zeros = bytes(len(ids))
    version, timestamp, uid = (
        unpack(info.get(field) or zeros)
        for field in (_INFO.version, _INFO.timestamp, _INFO.uid)
    )
    # Keys and values alternate. A 0 in a key position ends a node's tags; a 0 after an odd-length run is a value.
    keys_values = unpack(dense.get(_ELEMENT.keys_values) or zeros)
    delimiters = np.flatnonzero(keys_values == 0)
    delimiters = delimiters[np.diff(delimiters, prepend=-1) % 2 == 1]
    pairs = np.delete(keys_values, delimiters)
    return {
        "element_type": "node",
        "id": ids,
        "version": version,
        "edited_at": np.cumsum(_decode_zigzag(timestamp)),
        "uid": np.cumsum(_decode_zigzag(uid)),
        "lon": lon,
        "lat": lat,
        "tags": _build_tag_map(
            strings, pairs[::2], pairs[1::2], np.diff(delimiters, prepend=-1) // 2
        ),
    }


def _decode_elements(kind: str, elements: "_Messages", strings: pa.Array) -> dict:
    info = elements.nested(_ELEMENT.info)
    (keys, n_tags), (values, _) = elements.packed(_ELEMENT.keys), elements.packed(
        _ELEMENT.values
    )
    columns = {
        "element_type": kind,
        "id": elements.number(_ELEMENT.id),
        "version": info.number(_INFO.version),
        "edited_at": info.number(_INFO.timestamp),
        "uid": info.number(_INFO.uid),
        "tags": _build_tag_map(strings, keys, values, n_tags),
    }
    if kind == "node":
        return columns | {
            name: _decode_zigzag(elements.number(getattr(_ELEMENT, name)))
            for name in ("id", "lat", "lon")
        }
    deltas, counts = elements.packed(_LIST.nodes if kind == "way" else _LIST.member_ids)
    prefix_sums = offsets(_decode_zigzag(deltas))
    refs = prefix_sums[1:] - np.repeat(prefix_sums[offsets(counts)[:-1]], counts)
    if kind == "way":
        return {**columns, "nodes": build_list_array(pa.array(refs), counts)}
    types = pa.array(schema.ELEMENT_TYPES).take(elements.packed(_LIST.member_types)[0])
    roles = strings.take(elements.packed(_LIST.roles)[0])
    return {
        **columns,
        "members": build_list_array(
            build_struct_array(type=types, ref=refs, role=roles), counts
        ),
    }


def _build_tag_map(
    strings: pa.Array, keys: np.ndarray, values: np.ndarray, counts: np.ndarray
) -> pa.Array:
    if not len(keys) == len(values) == counts.sum():
        raise ValueError("keys and values do not pair up")
    return pa.MapArray.from_arrays(
        pa.array(offsets(counts), pa.int32()), strings.take(keys), strings.take(values)
    )


def _decompress_blob(blob: bytes) -> bytes:
    fields = dict(_iter_fields(blob))
    if _BLOB.raw in fields:
        return fields[_BLOB.raw]
    decompressor = (
        lzma.LZMADecompressor() if _BLOB.lzma in fields else zlib.decompressobj()
    )
    content = decompressor.decompress(
        fields.get(_BLOB.lzma) or fields[_BLOB.zlib], _MAX_BLOCK_BYTES
    )
    if not decompressor.eof:
        raise ValueError("a compressed block is cut off or too large")
    return content


def _iter_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the ``(field number, value)`` pairs of a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = 0
        for shift in range(0, 70, 7):
            byte, pos = message[pos], pos + 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value - (value >> 63 << 64)
        raise ValueError("a number does not end")

    while pos < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == _VARINT:
            yield field, read_varint()
            continue
        length = read_varint() if wire_type == _DELIMITED else _FIXED_BYTES[wire_type]
        if not 0 <= length <= len(message) - pos:
            raise ValueError("a field is cut off")
        yield field, message[pos : pos + length]
        pos += length


def _decode_varints(data: np.ndarray) -> np.ndarray:
    """Decode a buffer of consecutive varints."""
    if not len(data):
        return np.empty(0, np.int64)
    if data[-1] > 127:
        raise ValueError("a number does not end")
    lengths = np.diff(np.flatnonzero(data < 128), prepend=-1)
    shifted = (data & 127).astype(np.int64) << 7 * concat_ranges(
        np.zeros_like(lengths), lengths
    )
    return np.bitwise_or.reduceat(shifted, offsets(lengths)[:-1])


def _decode_zigzag(encoded: np.ndarray) -> np.ndarray:
    return (encoded.view(np.uint64) >> 1).view(np.int64) ^ -(encoded & 1)


class _Messages:
    """Vectorized parser for protobuf messages of one type. Each iteration reads the next field of every message."""

    def __init__(self, data: np.ndarray, start: np.ndarray, length: np.ndarray):
        self.data = data
        self.size = len(start)
        self.found = {}
        active = np.flatnonzero(length)
        pos, end = start[active], start + length
        while len(active):
            key, pos = self._varint_at(pos)
            value, pos = self._varint_at(pos)
            for field in np.unique(key >> 3).tolist():
                mask = key >> 3 == field
                self._field(field)[:, active[mask]] = pos[mask], value[mask]
            payload_size = np.where(
                key & 7 == _DELIMITED, value, np.where(key & 7 == _VARINT, 0, -1)
            )
            if ((payload_size < 0) | (payload_size > end[active] - pos)).any():
                raise ValueError("a field is malformed")
            has_more = pos + payload_size < end[active]
            active = active[has_more]
            pos = (pos + payload_size)[has_more]

    @classmethod
    def of(cls, messages: list[bytes]) -> "_Messages":
        lengths = np.array([len(message) for message in messages])
        return cls(
            np.frombuffer(b"".join(messages), np.uint8), offsets(lengths)[:-1], lengths
        )

    def number(self, field: int) -> np.ndarray:
        return self._field(field)[1]

    def nested(self, field: int) -> "_Messages":
        return _Messages(self.data, *self._field(field))

    def packed(self, field: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened integers of a packed field and their count per message."""
        start, length = self._field(field)
        data = self.data[concat_ranges(start, length)]
        return _decode_varints(data), np.bincount(
            parent_indices(length)[data < 128], minlength=self.size
        )

    def _field(self, field: int) -> np.ndarray:
        if field not in self.found:
            self.found[field] = np.zeros((2, self.size), np.int64)
        return self.found[field]

    def _varint_at(self, pos: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        last_pos = pos.copy()
        while (has_continuation := self.data[last_pos] > 127).any():
            last_pos += has_continuation
        return (
            _decode_varints(self.data[concat_ranges(pos, last_pos - pos + 1)]),
            last_pos + 1,
        )
