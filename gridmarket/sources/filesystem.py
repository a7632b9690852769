"""Basic file operations on any file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark and Hadoop treat the path literally."""
    return "".join(f"\\{char}" if char in "*?[]{}\\" else char for char in path)


class FileStatus(NamedTuple):
    size: int
    modified_millis: int


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
        entries = self._fs.listStatus(self._path(folder)) if self.exists(folder) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def file_names(self, path: str) -> Iterator[str]:
        """Lazily yield the names of files directly inside a folder, or of the file at ``path``."""
        entries = (
            self._fs.listStatusIterator(self._path(path)) if self.exists(path) else None
        )
        while entries is not None and entries.hasNext():
            if (entry := entries.next()).isFile():
                yield entry.getPath().getName()

    def status(self, path: str) -> FileStatus:
        entry = self._fs.getFileStatus(self._path(path))
        return FileStatus(entry.getLen(), entry.getModificationTime())

    def qualified(self, path: str) -> str:
        """Return the absolute path with its scheme, which resolves identically on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, path: str, content: bytes) -> None:
        """Write ``content`` to a small file, overwriting it if it exists."""
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Atomically create a file with ``content``. Fails if ``path`` already exists."""
        tmp_path = f"{path}.{uuid.uuid4().hex}.draft"
        self.write(tmp_path, content)
        self.move(tmp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, creating parent folders. Fails if ``target`` already exists."""
        self._fs.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(target)

    def copy(self, source: str, target: str) -> None:
        """Copy a file to ``target``, creating parent folders. Readers never see a partial file."""
        hadoop = self._jvm.org.apache.hadoop.fs
        src_path = self._path(source)
        tmp_path = self._path(f"{target}.{uuid.uuid4().hex}.draft")
        dst_path = self._path(target)
        src_fs = src_path.getFileSystem(self._conf)
        if self.is_folder(target):
            raise IsADirectoryError(target)
        hadoop.FileUtil.copy(src_fs, src_path, self._fs, tmp_path, False, self._conf)
        # A plain rename overwrites on mounted file systems. Others need the OVERWRITE option.
        if not self._fs.rename(tmp_path, dst_path):
            context = hadoop.FileContext.getFileContext(self._fs.getUri(), self._conf)
            options = self._gateway.new_array(hadoop.Options.Rename, 1)
            options[0] = hadoop.Options.Rename.OVERWRITE
            context.rename(tmp_path, dst_path, options)
