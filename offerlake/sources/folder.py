"""Directory listings and small control files on any file system Spark is configured for."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

# Process a backlog in micro-batches of about this size to limit reprocessing after a restart.
BATCH_BYTES = 16 << 30


def stream_options(batch_bytes: int) -> dict[str, str]:
    """Return file stream options. By default, Spark ignores files a week older than the newest."""
    return {"maxFileAge": "36500d", "maxBytesPerTrigger": str(batch_bytes)}


class FileInfo(NamedTuple):
    """File metadata at listing time. `changed_at` is the modification time in UTC."""

    path: str
    uri: str
    length: int
    changed_at: datetime

    @property
    def folder(self) -> str:
        """The parent folder's path."""
        return self.path.rpartition("/")[0]

    @property
    def name(self) -> str:
        """The file's base name."""
        return self.path.rpartition("/")[2]

    @property
    def stamp(self) -> str:
        """A size and modification time fingerprint to detect changes without opening the file."""
        return f"{self.length} bytes at {self.changed_at.isoformat()}"


class Folder:
    """A local, HDFS or object store folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(path)
        self._fs = self._root.getFileSystem(self._settings)

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._root).toUri().toASCIIString()

    def temporary_child(self, prefix: str) -> str:
        """Create a temporary subfolder, deleted on application exit, and return its path."""
        path = f"{self.path}/{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._new_path(path))
        self._fs.deleteOnExit(self._new_path(path))
        return path

    @contextmanager
    def passing_child(self, prefix: str) -> Iterator[str]:
        """Create a temporary subfolder, deleted on context exit, and yield its path."""
        path = f"{self.path}/{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._new_path(path))
        try:
            yield path
        finally:
            self._fs.delete(self._new_path(path), True)

    def names(self) -> list[str]:
        """Return sorted names of non-hidden entries, or an empty list if the folder is missing."""
        if not self._fs.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def files(self) -> list[FileInfo]:
        """List all files in the folder, including empty ones."""
        return [
            _to_file_info(status)
            for status in self._fs.listStatus(self._root)
            if status.isFile()
        ]

    def file(self, name: str) -> FileInfo | None:
        """Return a file's metadata, or None if it does not exist."""
        path = self._child(name)
        return (
            _to_file_info(self._fs.getFileStatus(path))
            if self._fs.exists(path)
            else None
        )

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        return self._read_from(name, 0).decode()

    def read_end(self, name: str, size: int = 4096) -> bytes:
        """Read up to `size` bytes from the end of a file."""
        return self._read_from(name, max(self.file(name).length - size, 0))

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small binary file."""
        temp_name = f"_{uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.publish(temp_name, name)

    def copy_in(self, path: str, name: str) -> None:
        """Stream a file from any of Spark's file systems into the folder."""
        source = self._new_path(path)
        getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy(
            source.getFileSystem(self._settings),
            source,
            self._fs,
            self._child(name),
            False,
            self._settings,
        )

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a completed temporary file to its final name, which must not already exist."""
        target = self._child(name)
        if self._fs.exists(target) or not self._fs.rename(
            self._child(temp_name), target
        ):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def _child(self, name: str) -> Any:
        return self._new_path(self._root, name)

    def _read_from(self, name: str, offset: int) -> bytes:
        stream = self._fs.open(self._child(name))
        try:
            stream.seek(offset)
            return bytes(stream.readAllBytes())
        finally:
            stream.close()


def _to_file_info(status: Any) -> FileInfo:
    path = status.getPath()
    modified_at = datetime(1970, 1, 1) + timedelta(
        milliseconds=status.getModificationTime()
    )
    return FileInfo(
        path.toString(), path.toUri().toASCIIString(), status.getLen(), modified_at
    )
