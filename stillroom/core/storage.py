"""File operations on shared storage, usable on both the driver and executors."""

import contextlib
import functools
import itertools
import os
import posixpath
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_URI = re.compile(r"([a-zA-Z][a-zA-Z0-9+.-]*):(?://([^/]*))?(/.*)?", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_RENAME_CAPABLE_FILESYSTEMS = ("local", "hdfs")
_LIST_PAGE_SIZE = 1000


def join(folder: str, *names: str) -> str:
    """Join path components onto ``folder``."""
    return "/".join([folder.rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return path.translate({ord(char): "\\" + char for char in "\\*?[]{}"})


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve the path against Spark's default filesystem so that code outside the JVM uses the same location."""
    uri = _URI.fullmatch(path)
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    if default_fs.startswith("file:") and (uri is None or uri[1] == "file"):
        return os.path.abspath(uri[3] if uri else path)
    if uri:
        return path
    if not path.startswith("/"):
        raise ValueError(f"Give an absolute path or a URI, not {path!r}")
    return default_fs.rstrip("/") + path


def exists(path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, fs_path = _resolve_path(path)
    return filesystem.get_file_info(fs_path).type != fs.FileType.NotFound


def is_file(path: str) -> bool:
    """Return whether the path is an existing file."""
    filesystem, fs_path = _resolve_path(path)
    return filesystem.get_file_info(fs_path).is_file


def get_mtime_ns(path: str) -> int | None:
    """Return the modification time in nanoseconds as reported by the filesystem, or ``None`` if the file is missing."""
    filesystem, fs_path = _resolve_path(path)
    return filesystem.get_file_info(fs_path).mtime_ns


def is_symlink(path: str) -> bool:
    """Return whether the path is a symlink. Following symlinks in a directory walk can cause an infinite loop."""
    filesystem, fs_path = _resolve_path(path)
    return filesystem.type_name == "local" and os.path.islink(fs_path)


def list_folder(path: str) -> Iterator[fs.FileInfo]:
    """Yield a folder's entries non-recursively, or nothing if it doesn't exist.

    Local and mounted folders are listed lazily. For other stores, Arrow can only fetch the full listing at once.
    """
    filesystem, fs_path = _resolve_path(path)
    if filesystem.type_name != "local":
        yield from filesystem.get_file_info(
            fs.FileSelector(fs_path, allow_not_found=True)
        )
    elif os.path.lexists(fs_path):
        with os.scandir(fs_path) as entries:
            for page in itertools.batched(entries, _LIST_PAGE_SIZE):
                yield from filesystem.get_file_info([entry.path for entry in page])


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, fs_path = _resolve_path(path)
    return filesystem.open_input_file(fs_path)


def read_file(path: str) -> bytes | None:
    """Return a file's bytes, or ``None`` if it is missing. Other errors propagate so that Spark retries the task."""
    filesystem, fs_path = _resolve_path(path)
    try:
        with filesystem.open_input_stream(fs_path, compression=None) as stream:
            return stream.read()
    except FileNotFoundError:
        return None


def read_range(path: str, offset: int, length: int) -> bytes:
    """Read ``length`` bytes starting at ``offset``, or fewer if the file ends first."""
    with open_file(path) as file:
        return file.read_at(max(0, min(length, file.size() - offset)), offset)


def write_file(path: str, content: bytes) -> None:
    """Write a file atomically so that readers never see partial content.

    Object store uploads only become visible once complete. Other filesystems use a hidden temporary file and a rename.
    """
    filesystem, fs_path = _resolve_path(path)
    if filesystem.type_name not in _RENAME_CAPABLE_FILESYSTEMS:
        _write_bytes(filesystem, fs_path, content)
        return
    folder = posixpath.dirname(fs_path)
    filesystem.create_dir(folder)
    temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}.part")
    try:
        _write_bytes(filesystem, temp_path, content)
        filesystem.move(temp_path, fs_path)
    except OSError:
        if filesystem.get_file_info(temp_path).is_file:
            filesystem.delete_file(temp_path)
        raise


def remove_folder(path: str) -> None:
    """Delete a folder if it exists. Intended for scratch folders created by this process."""
    filesystem, fs_path = _resolve_path(path)
    with contextlib.suppress(FileNotFoundError):
        filesystem.delete_dir(fs_path)


def _write_bytes(filesystem: fs.FileSystem, fs_path: str, content: bytes) -> None:
    with filesystem.open_output_stream(fs_path, compression=None) as stream:
        stream.write(content)


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return (filesystem, path). Only the scheme and host are parsed, so ``%``, ``#`` and ``?`` are literal."""
    uri = _URI.fullmatch(path)
    scheme, host, uri_path = uri.groups("") if uri else ("file", "", path)
    filesystem, base_path = _get_filesystem(scheme, host)
    return filesystem, base_path + uri_path


@functools.cache
def _get_filesystem(scheme: str, host: str) -> tuple[fs.FileSystem, str]:
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/"
    )
    return filesystem, base_path.rstrip("/")
