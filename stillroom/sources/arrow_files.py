"""Access Spark paths from Python tasks through Arrow file systems."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest.removeprefix("//")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)


def open_input_file(path: str) -> pa.NativeFile:
    """Open a file at a fully qualified path for random-access reading."""
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


@contextmanager
def published(path: str) -> Iterator[pa.NativeFile]:
    """Yield a temporary file that is renamed to ``path`` on success, making task retries safe."""
    file_system, fs_path = _resolve_filesystem(path)
    file_system.create_dir(posixpath.dirname(fs_path))
    temp_path = f"{fs_path}.{uuid.uuid4().hex}.unfinished"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, fs_path)
