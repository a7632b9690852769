"""PyArrow-based access to landed files from within Spark tasks."""

from __future__ import annotations

import io
import os
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow.fs as arrow_fs


class StorageError(RuntimeError):
    """A storage failure unrelated to file content. The task is retried and no file is rejected."""


class _StoredFile(io.RawIOBase):
    """A seekable file that raises ``StorageError`` to distinguish I/O errors from parse errors."""

    def __init__(self, path: str) -> None:
        fs, fs_path = resolve_filesystem(path)
        self._file = self._guarded(fs.open_input_file, fs_path)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        return self._guarded(self._file.readinto, buffer)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._file.tell(), self._file.size())[whence]
        if not 0 <= position <= self._file.size():
            raise OSError(f"offset {position} lies outside the file")
        return self._guarded(self._file.seek, position)

    @staticmethod
    def _guarded(func: Callable, arg: object):
        try:
            return func(arg)
        except OSError as error:
            raise StorageError(str(error)) from error


def resolve_filesystem(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow filesystem and the path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), rest
    host, _, relative_path = rest.removeprefix("//").partition("/")
    fs, root = arrow_fs.FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}://{host}")
    return fs, f"{root.rstrip('/')}/{relative_path}"


def open_stored(path: str) -> BinaryIO:
    return io.BufferedReader(_StoredFile(path))


def folder_entries(directory: str) -> Iterator[arrow_fs.FileInfo]:
    """List the files in a directory, non-recursively.

    Object store and HDFS listings include sizes and modification times. Local mounts need one stat
    call per file, so that metadata is omitted here and fetched in parallel with ``file_info``.
    """
    fs, fs_path = resolve_filesystem(directory)
    if isinstance(fs, arrow_fs.LocalFileSystem):
        return (
            arrow_fs.FileInfo(entry.path)
            for entry in os.scandir(fs_path)
            if entry.is_file()
        )
    return (
        entry
        for entry in fs.get_file_info(arrow_fs.FileSelector(fs_path))
        if entry.is_file
    )


def file_info(path: str) -> arrow_fs.FileInfo:
    fs, fs_path = resolve_filesystem(path)
    return fs.get_file_info(fs_path)
