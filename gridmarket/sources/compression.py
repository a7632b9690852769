"""Detect compression from a file's magic bytes, regardless of its extension."""

from __future__ import annotations

import bz2
import gzip
import lzma
import re
from collections.abc import Callable
from typing import BinaryIO

import pyarrow as pa

# Approximate compression ratio of market CSV data. Only used for size estimates when planning.
TYPICAL_COMPRESSION_RATIO = 8

_SIGNATURE_BYTES = 10

# Magic bytes of gzip, bzip2, xz and Zstandard.
_OPENERS = {
    rb"\x1f\x8b\x08": gzip.open,
    rb"BZh[1-9]1AY&SY": bz2.open,
    rb"\xfd7zXZ\x00": lzma.open,
    rb"\x28\xb5\x2f\xfd": lambda stream: pa.CompressedInputStream(stream, "zstd"),
}


def detect_decompressor(stream: BinaryIO) -> Callable[[BinaryIO], BinaryIO] | None:
    """Return a function that opens the stream for sequential reads, or None if uncompressed."""
    header = stream.read(_SIGNATURE_BYTES)
    stream.seek(0)
    return next(
        (opener for magic, opener in _OPENERS.items() if re.match(magic, header)), None
    )
