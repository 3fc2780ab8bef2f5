"""Lightweight file and folder operations on any file system that Spark can access."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# File names in each subfolder written and published by this process, keyed by subfolder URI.
_published: dict[str, set[str]] = {}


class Folder:
    """A folder accessed through the same Hadoop connector that Spark's readers use."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(path)
        self.uri: str = self._root.toString()

    def _child(self, name: str):
        return self._new_path(self._root, name)

    def create(self) -> "Folder":
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._root)
        return self

    def _new_subfolder(self, prefix: str):
        path = self._child(f"{prefix}-{uuid4().hex}")
        self._files.mkdirs(path)
        return path

    def subfolder_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        path = self._new_subfolder(prefix)
        self._files.deleteOnExit(path)
        return path.toString()

    @contextmanager
    def subfolder_for_block(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the ``with`` block exits."""
        path = self._new_subfolder(prefix)
        try:
            yield path.toString()
        finally:
            self._files.delete(path, True)

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder exists."""
        return self._files.exists(self._child(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the full paths of the files and subfolders that match a glob pattern."""
        statuses = self._files.globStatus(self._child(pattern))
        return [status.getPath().toString() for status in statuses]

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_name = f".draft-{uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder, failing if the destination already exists."""
        if self.has(new_name):
            raise FileExistsError(f"{self.uri}/{new_name} already exists")
        self._files.mkdirs(self._child(new_name).getParent())
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {self.uri}/{name} to {new_name}")

    def publish(self, name: str, write: Callable[[str], None]) -> None:
        """Call ``write`` with a staging folder, then move that folder to the subfolder ``name``.

        An existing version is deleted only if this process wrote it and its file listing is
        unchanged. Otherwise it may hold data this run does not own, so it moves to ``_replaced``.
        """
        version = f"{name}-{uuid4().hex[:12]}"
        write(f"{self.uri}/_drafts/{version}")
        if self.has(name) and self._names_in(name) == _published.get(
            f"{self.uri}/{name}"
        ):
            self._files.delete(self._child(name), True)
        if self.has(name):
            self.move(name, f"_replaced/{version}")
        _published[f"{self.uri}/{name}"] = self._names_in(f"_drafts/{version}")
        self.move(f"_drafts/{version}", name)

    def _names_in(self, subfolder: str) -> set[str]:
        return {
            file.getPath().getName()
            for file in self._files.listStatus(self._child(subfolder))
        }
