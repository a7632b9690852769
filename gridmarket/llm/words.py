"""Text normalisation and word hashing for operators that process text in Python workers."""

from __future__ import annotations

import re

import numpy as np
import xxhash

SPACE = ord(" ")

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_ASCII_LETTERS_ONLY = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else SPACE for byte in range(256)
)
# Matches Latin-1 symbols, general punctuation and CJK punctuation by their leading UTF-8 bytes.
_UNICODE_PUNCTUATION_PATTERN = re.compile(
    rb"\xc2.|\xe2[\x80\x81].|\xe3\x80.", re.DOTALL
)


def hash_words(content: bytes) -> np.ndarray:
    """Split on ASCII whitespace and return a 64-bit hash of each word."""
    words = content.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each n-gram of ``width`` words by doubling. The result is empty for shorter inputs."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix_hashes(hashes[:-step]) + hashes[step:]
        covered += step
    return hashes


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a non-linear bijection to 64-bit integers, so combined hashes are order-sensitive."""
    return (values ^ (values >> np.uint64(29))) * _GOLDEN_RATIO_64


def normalise_text(content: bytes) -> bytes:
    """Lowercase a text, replace digits and punctuation with spaces, and pad it with spaces."""
    lowercased = content.decode(errors="ignore").lower().encode()
    if b"\xc2" in lowercased or b"\xe2" in lowercased or b"\xe3" in lowercased:
        lowercased = _UNICODE_PUNCTUATION_PATTERN.sub(b" ", lowercased)
    return b" " + lowercased.translate(_ASCII_LETTERS_ONLY) + b" "
