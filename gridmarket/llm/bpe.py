"""Shuffle-free byte-level BPE encoding and decoding of a corpus with a given vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridmarket.llm.batches import map_arrow_slices, broadcast_model, to_utf8_bytes
from gridmarket.llm.transducer import Transducer, Utf8StreamDecoder, compile_merges

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex. Splits text into pieces that are encoded separately: contractions, words,
# numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code point ranges of the letters and numbers assigned after Unicode 16. tiktoken pre-tokenizes
# with Unicode 16, so it treats them as neither letters nor numbers.
NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()

_NEWER_UNICODE_PATTERN = "[{}]".format(
    "".join(
        "-".join(chr(int(bound, 16)) for bound in span.split("-"))
        for span in NEWER_UNICODE_RANGES
    )
)
_NONCHARACTER = "\uffff"
_CHUNK_IDS = 16_384


class Tokenizer:
    """Byte-level BPE tokenizer in which a token's rank is both its id and its merge priority.

    There are no special tokens: their string forms are encoded as ordinary text.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._ranks = dict(ranks)
        self._merges = compile_merges(ranks)
        self._pattern = regex.compile(pattern)

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Load a file with a base64 token and its rank per line, by default from TOKENIZER_DIR."""
        ranks_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        )
        entries = (
            line.split() for line in ranks_file.read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: Iterable[str]) -> pa.ListArray:
        """Encode each text as token ids, running the transducer once per distinct piece."""
        pieces, offsets = [], [0]
        for text_pieces in self._split(list(texts)):
            pieces += text_pieces
            offsets.append(len(pieces))
        dict_encoded = pa.array(pieces, pa.binary()).dictionary_encode()
        tokens = self._transducer.run_all(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(tokens.offsets.take(offsets), tokens.values)

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
        end_offsets = np.cumsum(token_ids.value_lengths().fill_null(0).to_numpy())
        return [
            "".join(
                self.decode_stream(
                    np.split(ids, range(_CHUNK_IDS, len(ids), _CHUNK_IDS))
                )
            )
            for ids in np.split(flat_ids, end_offsets)[:-1]
        ]

    def decode_stream(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Decode chunks of ids incrementally. Unknown ids and malformed bytes become U+FFFD."""
        decoder = Utf8StreamDecoder()
        unknown_id = len(self._spellings) - 1
        for chunk in chunks:
            clipped_ids = np.asarray(chunk, np.int64).clip(-1, unknown_id)
            yield decoder.feed(b"".join(self._spellings[clipped_ids].tolist()))
        yield decoder.close()

    def _split(self, texts: list[str]) -> Iterator[list[str]]:
        """Pre-tokenize each text, treating ``NEWER_UNICODE_RANGES`` as unassigned code points."""
        mask_flags = pc.match_substring_regex(
            pa.array(texts, pa.string()), _NEWER_UNICODE_PATTERN
        )
        for text, needs_masking in zip(texts, mask_flags.to_pylist()):
            if needs_masking:
                masked = regex.sub(_NEWER_UNICODE_PATTERN, _NONCHARACTER, text)
                yield [
                    text[slice(*match.span())]
                    for match in self._pattern.finditer(masked)
                ]
            else:
                yield self._pattern.findall(text, concurrent=False)

    def __getstate__(self) -> dict:
        """Exclude cached properties from the pickled state."""
        return {name: vars(self)[name] for name in ("_ranks", "_merges", "_pattern")}

    @cached_property
    def _transducer(self) -> Transducer:
        return Transducer(self._ranks, self._merges)

    @cached_property
    def _spellings(self) -> np.ndarray:
        """Lookup table from token id to bytes, with a final U+FFFD entry for unknown ids."""
        id_to_bytes = np.full(max(self._ranks.values()) + 2, "\ufffd".encode(), object)
        for token, rank in self._ranks.items():
            id_to_bytes[rank] = token
        return id_to_bytes


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id`` and the ``token_ids`` of the full text for each row.

    Null or empty text yields no tokens, and malformed UTF-8 is read as U+FFFD. Null ids and
    duplicate rows pass through, other columns are ignored, and empty input gives an empty result.
    """
    tokenizer_bc = broadcast_model(docs.sparkSession, tokenizer)

    def encode(contents: pa.BinaryArray) -> pa.ListArray:
        return tokenizer_bc.value.encode(_decode_utf8(contents))

    return docs.select(
        "doc_id",
        map_arrow_slices(encode, "array<int>", to_utf8_bytes("text")).alias(
            "token_ids"
        ),
    )


def decode_documents(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``token_ids`` for each row.

    A null or empty list decodes to an empty string, and a null or unknown token id to U+FFFD.
    """
    text = map_arrow_slices(tokenizer.decode, "string", col("token_ids"))
    return encoded_df.select("doc_id", text.alias("text"))


def round_trip_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Combine ``encode_documents`` and ``decode_documents`` in one pass, with the same edge cases.

    Returns ``doc_id``, ``token_ids``, the ``decoded`` text and an ``is_lossless`` flag per row.
    """
    tokenizer_bc = broadcast_model(docs.sparkSession, tokenizer)

    def encode_and_decode(contents: pa.BinaryArray) -> pa.StructArray:
        ids = tokenizer_bc.value.encode(_decode_utf8(contents))
        decoded = pa.array(tokenizer_bc.value.decode(ids), pa.string())
        return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    round_trip = map_arrow_slices(
        encode_and_decode, "token_ids array<int>, decoded string", to_utf8_bytes("text")
    )
    is_lossless = to_utf8_bytes("coded.decoded") == to_utf8_bytes("text")
    return docs.select("doc_id", "text", round_trip.alias("coded")).select(
        "doc_id", "coded.*", is_lossless.alias("is_lossless")
    )


def _decode_utf8(contents: pa.BinaryArray) -> Iterator[str]:
    return (content.decode(errors="replace") for content in contents.to_pylist())
