"""Token ids by a file of the ``tokenizers`` library, with each distinct word encoded just once."""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import batched, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from gridmarket.llm.batches import to_binary_buffers, from_binary_buffers
from gridmarket.llm.words import SPACE

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Ids are passed around packed, in this type.
ID_TYPE = np.dtype("<u4")

# A worker remembers so many words, none longer than this.
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 48

_WORDS_PER_CALL = 4_096

# All white space beyond ASCII starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = np.array([0xC2, 0xE1, 0xE2, 0xE3], np.uint8)


class Encoder:
    """Gives the ids that the library gives a whole text, with no special tokens added.

    A plain byte-level tokenizer never merges across the end of a word, so its texts are cut into
    words, most of which have been met before. Any other tokenizer is handed whole texts, and so is
    this one if a text spells out one of its special tokens.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        described = json.loads(definition)
        splitter = described["pre_tokenizer"] or {}
        self._special = [token["content"] for token in described["added_tokens"]]
        self._goes_by_words = (
            described["normalizer"] is None
            and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter["add_prefix_space"]
        )
        self._known: dict[bytes, bytes] = {}

    @classmethod
    def load(cls, path: str | None = None) -> Encoder:
        """Read a tokenizer's JSON file; by default from the folder TOKENIZER_DIR."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        return cls(file.read_text(encoding="utf-8"))

    def encode(self, contents: pa.BinaryArray) -> pa.BinaryArray:
        """The packed ids of each UTF-8 text. Malformed bytes are read as U+FFFD."""
        data, text_bounds = to_binary_buffers(contents)
        word_bounds = self._word_bounds(contents, data, text_bounds)
        words = from_binary_buffers(data, word_bounds).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, id_bounds = to_binary_buffers(self._ids_of(distinct).take(words.indices))
        return from_binary_buffers(
            ids, id_bounds[np.searchsorted(word_bounds, text_bounds)]
        )

    def _word_bounds(
        self, contents: pa.BinaryArray, data: np.ndarray, text_bounds: np.ndarray
    ) -> np.ndarray:
        """Cut where ASCII letters end at another ASCII sign, and before the space of a word."""
        is_whole = np.full(len(contents), not self._goes_by_words)
        for spelling in self._special:
            is_whole |= pc.match_substring(contents, spelling).to_numpy(
                zero_copy_only=False
            )
        is_letter = (data | 32 >= ord("a")) & (data | 32 <= ord("z"))
        following = data[1:]
        may_be_blank = (following <= SPACE) | np.isin(
            following, _UNICODE_SPACE_LEAD_BYTES, kind="sort"
        )
        is_bound = np.zeros(len(data) + 1, bool)
        is_bound[1:-1] = is_letter[:-1] & ~is_letter[1:] & (following < 128)
        is_bound[:-2] |= (data[:-1] == SPACE) & ~may_be_blank
        for text in np.flatnonzero(is_whole):
            is_bound[text_bounds[text] : text_bounds[text + 1]] = False
        is_bound[text_bounds] = True
        return np.flatnonzero(is_bound)

    def _ids_of(self, words: list[bytes]) -> pa.BinaryArray:
        ids = list(map(self._known.get, words))
        missing = [at for at, own in enumerate(ids) if own is None]
        for places in batched(missing, _WORDS_PER_CALL):
            texts = [words[at].decode(errors="replace") for at in places]
            encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            for at, own in zip(places, encoded):
                ids[at] = np.array(own.ids, ID_TYPE).tobytes()
        # Frequent words turn up first, so a full cache is simply kept as it is.
        short = (
            (words[at], ids[at])
            for at in missing
            if len(words[at]) <= MAX_CACHED_WORD_BYTES
        )
        self._known.update(islice(short, MAX_CACHED_WORDS - len(self._known)))
        return pa.array(ids, pa.binary())

    def __reduce__(self) -> tuple:
        """What was built or learned in this process stays behind."""
        return Encoder, (self._definition,)

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        # A task has one core, but the library would start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
