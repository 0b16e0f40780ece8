"""Streaming writer for a single-layer shapefile and its sidecar files."""

import itertools
import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, greatest, least, lit

from mapslice.kernels.arrays import offsets, parent_indices, concat_ranges
from mapslice.schema import TAG_NAMES
from mapslice.sinks.projected import VERTEX_BYTES, WKT, LayerFile

SHAPE_TYPES = {"point": 1, "line": 3, "polygon": 5}
HEADER_BYTES = 100
MAX_FILE_BYTES = 2**31 - 1
MAX_NAME_LENGTH, MAX_TEXT_BYTES = 10, 254

# dBASE field width and decimal count for each numeric type.
_NUMBER_FIELDS = {pa.int32(): (11, 0), pa.int64(): (20, 0), pa.float64(): (24, 15)}
_RECORD_HEAD_BYTES, _DESCRIPTOR_BYTES = 8, 32
_CHUNK_BYTES = 16 << 20
_EMPTY_FILE_STATS = {"n_rows": 0, "shape_bytes": 0, "extent": [0.0] * 4, "widths": []}


def encode_shape(layer: str, bbox: list[float], pieces: list[list[bytes]]) -> bytes:
    """Encode a geometry as the content of one .shp record."""
    rings = [ring for piece in pieces for ring in piece if ring]
    if not rings:
        return struct.pack("<i", 0)
    if layer == "point":
        return struct.pack("<i", SHAPE_TYPES[layer]) + rings[0][:VERTEX_BYTES]
    *starts, n_points = itertools.accumulate(
        (len(ring) // VERTEX_BYTES for ring in rings), initial=0
    )
    header = struct.pack(
        f"<i4d{2 + len(rings)}i",
        SHAPE_TYPES[layer],
        *bbox,
        len(rings),
        n_points,
        *starts,
    )
    return b"".join([header, *rings])


def estimate_max_file_bytes(stats: Column, n_other_fields: int) -> Column:
    """Return a tight upper bound on the size in bytes of the larger of the .shp and .dbf files."""
    fixed_bytes = len(TAG_NAMES) + n_other_fields * max(
        width for width, _ in _NUMBER_FIELDS.values()
    )
    record_bytes = aggregate(
        stats["widths"]["width"],
        lit(fixed_bytes),
        lambda acc, w: acc + least(w, lit(MAX_TEXT_BYTES)),
    )
    dbf_bytes = (
        _DESCRIPTOR_BYTES * (len(TAG_NAMES) + n_other_fields + 2)
        + stats["n_rows"] * record_bytes
    )
    return greatest(
        dbf_bytes,
        HEADER_BYTES + stats["n_rows"] * _RECORD_HEAD_BYTES + stats["shape_bytes"],
    )


def write(file: LayerFile) -> int:
    """Write all five files in one pass and return the row count. Only the index is buffered (4 bytes per row)."""
    stem = file.name.removesuffix(".shp")
    stats = file.totals or _EMPTY_FILE_STATS
    for extension, content in (("prj", WKT.encode()), ("cpg", b"UTF-8")):
        with file.create(f"{stem}.{extension}", len(content)) as stream:
            stream.write(content)
    counts = _write_geometry(file, stem, stats), _write_attributes(file, stem, stats)
    if set(counts) != {stats["n_rows"]}:
        raise OSError(
            f"{file.name} got {counts} shapes and attribute rows instead of {stats['n_rows']}"
        )
    return stats["n_rows"]


def field_names(columns: Iterable[str]) -> list[str]:
    """Truncate column names to the dBASE limit of ten characters, adding a numeric suffix on collision."""
    names: list[str] = []
    for column in columns:
        suffixes = itertools.chain(
            [""], (f"_{number}" for number in itertools.count(1))
        )
        candidates = (
            column[: MAX_NAME_LENGTH - len(suffix)] + suffix for suffix in suffixes
        )
        names.append(next(name for name in candidates if name not in names))
    return names


def _write_geometry(file: LayerFile, stem: str, stats: dict) -> int:
    def encode_header(n_bytes: int) -> bytes:
        extent = np.nan_to_num(stats["extent"], posinf=0.0, neginf=0.0)
        code_and_length = struct.pack(">i20xi", 9994, n_bytes // 2)
        return code_and_length + struct.pack(
            "<2i4d32x", 1000, SHAPE_TYPES[file.layer], *extent
        )

    index_bytes = HEADER_BYTES + _RECORD_HEAD_BYTES * stats["n_rows"]
    lengths, n_rows = [], 0
    with file.create(
        file.name, n_bytes := index_bytes + stats["shape_bytes"]
    ) as stream:
        stream.write(encode_header(n_bytes))
        for shapes in (shapes.to_numpy(zero_copy_only=False) for shapes in file.shapes):
            stream.write(
                b"".join(
                    struct.pack(">2i", n, len(s) // 2) + s
                    for n, s in enumerate(shapes, n_rows + 1)
                )
            )
            lengths.append(np.fromiter(map(len, shapes), np.int32))
            n_rows += len(shapes)
    with file.create(f"{stem}.shx", index_bytes) as stream:
        stream.write(encode_header(index_bytes))
        starts = [HEADER_BYTES]
        for sizes in lengths:
            starts = starts[-1] + offsets(sizes + _RECORD_HEAD_BYTES)
            stream.write(
                (np.column_stack([starts[:-1], sizes]) // 2).astype(">i4").tobytes()
            )
    return n_rows


def _write_attributes(file: LayerFile, stem: str, stats: dict) -> int:
    max_widths = {entry["key"]: entry["width"] for entry in stats["widths"]}
    descriptors, widths = [], []
    for name, field in zip(field_names(file.fields.names), file.fields):
        width, decimals = _NUMBER_FIELDS.get(
            field.type, (min(max_widths.get(field.name) or 1, MAX_TEXT_BYTES), 0)
        )
        type_code = b"N" if field.type in _NUMBER_FIELDS else b"C"
        descriptors.append(
            struct.pack("<11sc4x2B14x", name.encode(), type_code, width, decimals)
        )
        widths.append(width)
    header_bytes = _DESCRIPTOR_BYTES * (1 + len(widths)) + 1
    record_bytes = 1 + sum(widths)
    n_rows = 0
    with file.create(
        f"{stem}.dbf", header_bytes + stats["n_rows"] * record_bytes + 1
    ) as stream:
        # Use a fixed date so that task retries produce byte-identical output.
        stream.write(
            struct.pack(
                "<4BI2H20x", 3, 80, 1, 1, stats["n_rows"], header_bytes, record_bytes
            )
        )
        stream.write(b"".join(descriptors) + b"\r")
        chunk_rows = max(1, _CHUNK_BYTES // record_bytes)
        for batch, _ in file.rows:
            for start in range(0, len(batch), chunk_rows):
                stream.write(
                    _encode_attribute_records(batch[start : start + chunk_rows], widths)
                )
            n_rows += len(batch)
        stream.write(b"\x1a")
    return n_rows


def _encode_attribute_records(table: pa.Table, widths: list[int]) -> bytes:
    records = np.full((len(table), 1 + sum(widths)), ord(" "), np.uint8)
    for column, position, width in zip(table.columns, 1 + offsets(widths), widths):
        if column.null_count < len(column):
            data, starts, lengths = _text(column, width)
            padding = (width - lengths) * (column.type in _NUMBER_FIELDS)
            records[
                parent_indices(lengths), concat_ranges(position + padding, lengths)
            ] = data[concat_ranges(starts, lengths)]
    return records.tobytes()


def _text(
    column: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a column's UTF-8 buffer, value offsets and lengths, truncated to ``width`` at a character boundary."""
    text = column.cast(pa.large_string()).fill_null("").combine_chunks()
    _, bounds, data = text.buffers()
    data = np.frombuffer(data, np.uint8)
    bounds = np.frombuffer(bounds, np.int64)[text.offset :][: len(text) + 1]
    starts, lengths = bounds[:-1], np.diff(bounds)
    truncated = np.flatnonzero(lengths > width)
    lengths[truncated] = width
    while len(
        truncated := truncated[
            data[starts[truncated] + lengths[truncated]] & 0xC0 == 0x80
        ]
    ):
        lengths[truncated] -= 1
    return data, starts, lengths
