"""Parser for the osmChange format: gzipped XML with ``create``, ``modify`` and ``delete`` blocks of full elements.

Spark's XML source reads an entire block as one row, loses the order between blocks and cannot detect truncated
files, so this module uses a streaming parser instead.
"""

import gzip
import zlib
from collections.abc import Iterator
from datetime import datetime
from xml.etree import ElementTree

import pyarrow as pa

from mapslice import schema

ERRORS = (
    ValueError,
    LookupError,
    OverflowError,
    EOFError,
    gzip.BadGzipFile,
    zlib.error,
    ElementTree.ParseError,
)
OPS = ("create", "modify", "delete")

_BATCH_ROWS = 10_000


def decode_diff(stream: pa.NativeFile) -> Iterator[dict]:
    """Yield a file's changes as columnar batches. ``change_no`` is each change's position in the file."""
    rows = []
    for change_no, change in enumerate(_iter_changes(stream)):
        rows.append({**change, "change_no": change_no})
        if len(rows) == _BATCH_ROWS:
            yield _rows_to_columns(rows)
            rows = []
    if rows:
        yield _rows_to_columns(rows)


def _rows_to_columns(rows: list[dict]) -> dict:
    return {name: [row[name] for row in rows] for name in rows[0]}


def _iter_changes(stream: pa.NativeFile) -> Iterator[dict]:
    open_tags = []
    for event, node in ElementTree.iterparse(
        gzip.GzipFile(fileobj=stream, mode="rb"), ("start", "end")
    ):
        if event == "start":
            if not open_tags and node.tag != "osmChange":
                raise ValueError(f"the document is <{node.tag}>, not <osmChange>")
            open_tags.append(node)
            continue
        open_tags.pop()
        if (
            len(open_tags) == 2
            and open_tags[1].tag in OPS
            and node.tag in schema.ELEMENT_TYPES
        ):
            yield _parse_change(open_tags[1].tag, node)
        if 1 <= len(open_tags) <= 2:
            open_tags[-1].remove(node)


def _parse_change(op: str, element: ElementTree.Element) -> dict:
    def parse_optional_attr(name: str, convert):
        return None if (text := element.get(name)) is None else convert(text)

    nodes = [int(child.attrib["ref"]) for child in element.findall("nd")]
    members = [
        (m.attrib["type"], int(m.attrib["ref"]), m.get("role", ""))
        for m in element.findall("member")
    ]
    return {
        "op": op,
        "element_type": element.tag,
        "id": int(element.attrib["id"]),
        "version": parse_optional_attr("version", int),
        "edited_at": parse_optional_attr("timestamp", datetime.fromisoformat),
        "uid": parse_optional_attr("uid", int),
        "lon": parse_optional_attr("lon", float),
        "lat": parse_optional_attr("lat", float),
        "nodes": nodes if element.tag == "way" else None,
        "members": members if element.tag == "relation" else None,
        "tags": list(
            {
                child.attrib["k"]: child.get("v", "")
                for child in element.findall("tag")
            }.items()
        ),
    }
