"""Filesystem helpers for local disks, HDFS and object stores, usable on both the driver and executors.

Paths without a scheme are treated as local. Jobs resolve their directories with :func:`mapslice.runtime.locate` first.
"""

import os
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import filterfalse
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
COPY_BUFFER_BYTES = 8 << 20


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    scheme, separator, rest = path.partition("://")
    if not separator:
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{quote(rest, safe='/:@')}"
    )


def join(directory: str, *segments: str) -> str:
    """Join path segments, skipping empty ones."""
    return "/".join([str(directory).rstrip("/"), *filter(None, segments)])


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def exists(path: str) -> bool:
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.get_file_info(fs_path).type != fs.FileType.NotFound


def stat_file(path: str) -> tuple[int | None, int | None]:
    """Return a file's size and modification time in nanoseconds, or ``(None, None)`` if it does not exist."""
    filesystem, fs_path = _resolve_filesystem(path)
    info = filesystem.get_file_info(fs_path)
    return info.size, info.mtime_ns


def to_local_path(path: str) -> str | None:
    """Return the local filesystem path, or ``None`` if the path is remote."""
    filesystem, fs_path = _resolve_filesystem(path)
    return fs_path if isinstance(filesystem, fs.LocalFileSystem) else None


def _list_entries(directory: str, recursive: bool = False) -> list[fs.FileInfo]:
    """List directory entries, excluding hidden and marker files. A missing directory is treated as empty."""
    filesystem, fs_path = _resolve_filesystem(directory)
    entries = filesystem.get_file_info(
        fs.FileSelector(fs_path, allow_not_found=True, recursive=recursive)
    )
    return [info for info in entries if not info.base_name.startswith((".", "_"))]


def list_file_names(directory: str) -> list[str]:
    return sorted(info.base_name for info in _list_entries(directory) if info.is_file)


def list_subdirs(directory: str) -> list[str]:
    return sorted(
        info.base_name for info in _list_entries(directory) if not info.is_file
    )


def list_dir_stats(directory: str) -> list[tuple[str, int | None, int | None]]:
    """Return ``(name, size, mtime_ns)`` for each directory entry. The size is ``None`` for subdirectories."""
    entries = (
        info
        for info in _list_entries(directory)
        if info.type in (fs.FileType.File, fs.FileType.Directory)
    )
    return [
        (info.base_name, info.size if info.is_file else None, info.mtime_ns)
        for info in entries
    ]


def list_file_sizes(directory: str) -> list[int]:
    """Recursively list the sizes of the files under a directory."""
    return [
        info.size for info in _list_entries(directory, recursive=True) if info.is_file
    ]


def make_dir(directory: str) -> None:
    filesystem, fs_path = _resolve_filesystem(directory)
    filesystem.create_dir(fs_path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def read_bytes(path: str) -> bytes:
    with open_file(path) as stream:
        return stream.read()


def hidden_temp_path(path: str) -> str:
    """Return a unique temporary path in the same directory as ``path``, hidden so that readers skip it."""
    return posixpath.join(posixpath.dirname(path), unique_name(".unfinished"))


def rename(source: str, target: str) -> None:
    make_dir(posixpath.dirname(target))
    filesystem, fs_path = _resolve_filesystem(source)
    filesystem.move(fs_path, _resolve_filesystem(target)[1])


def commit_file(
    temp_path: str, target: str, expected_size: int, min_mtime_ns: int
) -> None:
    """Rename a temporary file to ``target`` and verify it against its earlier :func:`stat_file` result.

    Safe to retry after a successful rename. Raises ``FileNotFoundError`` if the temporary file was lost.
    """
    if exists(temp_path):
        rename(temp_path, target)
    actual_size, actual_mtime_ns = stat_file(target)
    if actual_size != expected_size or actual_mtime_ns < min_mtime_ns:
        raise FileNotFoundError(
            f"the new {target} was lost before it could be published"
        )


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that task retries and speculative execution are safe."""
    filesystem, fs_path = _resolve_filesystem(path)
    temp_path = hidden_temp_path(fs_path)
    filesystem.create_dir(posixpath.dirname(fs_path))
    stream = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
        filesystem.move(temp_path, fs_path)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise


def write_bytes(path: str, content: bytes) -> None:
    with create_file(path) as stream:
        stream.write(content)


class ManagedDirectory:
    """A uniquely named directory under ``parent``. These are the only directories this package deletes."""

    def __init__(self, parent: str, prefix: str):
        self.name = unique_name(prefix)
        self.path = join(parent, self.name)

    def remove(self) -> None:
        if exists(self.path):
            _delete_dir(self.path)

    def keep_only(self, should_keep: Callable[[str], bool]) -> None:
        """Delete the subdirectories whose names do not satisfy ``should_keep``."""
        for name in filterfalse(should_keep, list_subdirs(self.path)):
            _delete_dir(join(self.path, name))


def _delete_dir(directory: str) -> None:
    filesystem, fs_path = _resolve_filesystem(directory)
    filesystem.delete_dir(fs_path)
