"""Access shared storage from executor tasks through Arrow filesystems."""

from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import dirname
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified Hadoop path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


@contextmanager
def new_file(storage: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so that task retries are safe."""
    temp_path = f"{dirname(path)}/.draft-{uuid4().hex}"
    with storage.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    storage.move(temp_path, path)
