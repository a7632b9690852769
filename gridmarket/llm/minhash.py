"""Word shingling, b-bit MinHash sketches and Jaccard similarity estimation.

See Li and König, "b-Bit Minwise Hashing" (2010).
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    get,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    when,
)

from gridmarket.llm.words import hash_ngrams, mix_hashes, hash_words

NUM_PERMUTATIONS = 256
BITS_PER_HASH = 2

# Maximum probability that LSH banding or the sketch estimate misses a pair exactly at the threshold.
FALSE_NEGATIVE_RATE = 5e-6

SIGNATURE_SCHEMA = (
    "n_shingles long, set_print binary, sketch array<long>, buckets array<long>"
)

_SKETCH_WORDS = NUM_PERMUTATIONS * BITS_PER_HASH // 64
_COLLISION_PROBABILITY = 2.0**-BITS_PER_HASH
_LOW_BITS_MASK = sum(1 << shift for shift in range(0, 64, BITS_PER_HASH))
_SHIFTS = np.arange(0, 64, BITS_PER_HASH, dtype=np.uint64)
_BLOCK_SHINGLES = 512
_HASH_MULTIPLIERS = np.random.default_rng(0).integers(
    0, 2**32, NUM_PERMUTATIONS, np.uint32
) | np.uint32(1)
_SALTS = np.random.default_rng(1).integers(0, 2**64, NUM_PERMUTATIONS, np.uint64)


class Banding(NamedTuple):
    """LSH banding parameters: the number of bands and of MinHash values (rows) per band."""

    bands: int
    rows: int

    @classmethod
    def catching(cls, similarity: float) -> Banding:
        """Return the most selective banding (most rows per band) within ``FALSE_NEGATIVE_RATE``."""
        for rows in range(16, 0, -1):
            for bands in range(1, NUM_PERMUTATIONS // rows + 1):
                if (1 - similarity**rows) ** bands <= FALSE_NEGATIVE_RATE:
                    return cls(bands, rows)
        raise ValueError(
            f"a similarity of {similarity} is too low to be found reliably"
        )


def shingle_set(content: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return ASCII-lowercased ``width``-word shingles. Shorter non-blank texts give one shingle."""
    words = content.lower().split()
    return set(zip(*(words[start:] for start in range(min(width, len(words))))))


def shingle_hashes(content: bytes, width: int) -> np.ndarray:
    """Return the 64-bit hashes of the shingles in ``shingle_set``, in ascending order."""
    hashes = hash_words(content.lower())
    shingles = np.sort(hash_ngrams(hashes, min(width, len(hashes))))
    return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def signature(content: bytes, width: int, banding: Banding) -> tuple:
    """Return a text's shingle count, shingle set fingerprint, packed sketch and LSH buckets."""
    shingles = shingle_hashes(content, width)
    if not len(shingles):
        return 0, None, None, None
    hashes32 = shingles.astype(np.uint32)[:, None]
    blocks = (
        hashes32[i : i + _BLOCK_SHINGLES]
        for i in range(0, len(hashes32), _BLOCK_SHINGLES)
    )
    min_hashes = reduce(
        np.minimum, ((block * _HASH_MULTIPLIERS).min(axis=0) for block in blocks)
    )
    # A product's low bits depend only on its factors' low bits, so mix the MinHash values first.
    mixed = mix_hashes(mix_hashes(min_hashes + _SALTS))
    low_bits = (mixed & np.uint64(2**BITS_PER_HASH - 1)).reshape(_SKETCH_WORDS, -1)
    sketch = (low_bits << _SHIFTS).sum(axis=1)
    buckets = mixed[: banding.bands * banding.rows].reshape(banding).sum(axis=1)
    fingerprint = xxhash.xxh3_128_digest(shingles)
    return len(shingles), fingerprint, sketch.view(np.int64), buckets.view(np.int64)


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity from two sketches, correcting for random low-bit collisions."""

    def count_mismatches(word_index: int) -> Column:
        mismatch_bits = xor_bits = left[word_index].bitwiseXOR(right[word_index])
        for shift in range(1, BITS_PER_HASH):
            mismatch_bits = mismatch_bits.bitwiseOR(shiftrightunsigned(xor_bits, shift))
        return bit_count(mismatch_bits.bitwiseAND(_LOW_BITS_MASK))

    match_rate = (
        1 - reduce(add, map(count_mismatches, range(_SKETCH_WORDS))) / NUM_PERMUTATIONS
    )
    return (match_rate - _COLLISION_PROBABILITY) / (1 - _COLLISION_PROBABILITY)


def parities(shingles: np.ndarray) -> np.ndarray:
    """Return a packed parity bitmap in which each shingle flips one bit.

    The bitmap size is a power of two, with at least four bits per shingle.
    """
    n_bits = max(64, 1 << (4 * len(shingles) - 1).bit_length())
    flip_counts = np.bincount(
        (shingles % np.uint64(n_bits)).view(np.int64), minlength=n_bits
    )
    return np.packbits(flip_counts & 1).view(np.int64)


def min_symmetric_difference(left: Column, right: Column) -> Column:
    """Return a lower bound on the symmetric difference size of two sets, from their ``parities``.

    Shared shingles cancel out, so each differing bit implies at least one unshared shingle. A bitmap
    twice as long as the other is XOR-folded first; if the lengths differ by more, the result is 0.
    """
    n_words = least(size(left), size(right))

    def add_differing_bits(acc: Column, i: Column) -> Column:
        upper_word = coalesce(get(left, i + n_words), get(right, i + n_words), lit(0))
        return acc + bit_count(left[i].bitwiseXOR(right[i]).bitwiseXOR(upper_word))

    hamming_distance = aggregate(
        sequence(lit(0), n_words - 1), lit(0), add_differing_bits
    )
    return when(size(left) + size(right) <= 3 * n_words, hamming_distance).otherwise(0)


def estimate_lower_bound(similarity: float) -> float:
    """Return a lower confidence bound on the Jaccard estimate for a pair with this similarity.

    The estimate falls below the bound with probability at most ``FALSE_NEGATIVE_RATE``.
    """
    match_prob = similarity + (1 - similarity) * _COLLISION_PROBABILITY
    binomial_pmf = [
        math.comb(NUM_PERMUTATIONS, n)
        * match_prob**n
        * (1 - match_prob) ** (NUM_PERMUTATIONS - n)
        for n in range(NUM_PERMUTATIONS + 1)
    ]
    min_matches = int(np.searchsorted(np.cumsum(binomial_pmf), FALSE_NEGATIVE_RATE))
    return ((min_matches - 0.5) / NUM_PERMUTATIONS - _COLLISION_PROBABILITY) / (
        1 - _COLLISION_PROBABILITY
    )
