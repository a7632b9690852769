"""State machines for byte-level BPE: a bytes-to-tokens transducer and a streaming UTF-8 decoder.

A token sequence is the BPE encoding of its bytes if and only if no two adjacent tokens would have
been merged across their boundary (Berglund, Martens and van der Merwe, "Constructing a BPE
Tokenization DFA", 2024). A transducer can therefore choose token boundaries nondeterministically
and validate each token against the previous one. Its determinisation tracks all candidate
tokenisations at once and emits their common prefix.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Mapping, Sequence
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The input alphabet is the 256 byte values plus an end-of-input symbol.
_END_SYMBOL = 256
_ALPHABET_SIZE = 257

_LOCKSTEP_BYTES = 64
_LOCKSTEP_INPUTS = 8_192
_ARC_CACHE_SIZE = 1_000_003

Merges = Mapping[int, tuple[int, int]]

# A candidate tokenisation: complete tokens not yet emitted, and the bytes of its partial token.
Guess = tuple[tuple[int, ...], bytes]


def compile_merges(ranks: Mapping[bytes, int]) -> dict[int, tuple[int, int]]:
    """Map each multi-byte token to the pair of earlier tokens that it is merged from."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    merges = {}
    for token, rank in ranks.items():
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            pair_ranks = [
                ranks.get(left + right, math.inf)
                for left, right in zip(parts, parts[1:])
            ]
            i = pair_ranks.index(min(pair_ranks))
            if pair_ranks[i] > rank:
                raise ValueError(f"token {rank} cannot be merged from earlier tokens")
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            merges[rank] = (ranks[parts[0]], ranks[parts[1]])
    return merges


class Transducer:
    """A lazily built deterministic transducer from bytes to token ids.

    A state represents the bytes that were read but not yet emitted. Their maximum number depends
    only on the vocabulary, not on the text. The full machine would be far too large, so arcs are
    created on first use and the whole cache is cleared soon after it reaches ``max_arcs``.

    An arc holds its target state and the offset and length of its tokens in a shared output buffer.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], merges: Merges, max_arcs: int = 450_000
    ) -> None:
        self._tokens = ranks
        self._unfinished = {token[:n] for token in ranks for n in range(1, len(token))}
        self._merges = merges
        self._merged = {parts: rank for rank, parts in merges.items()}
        self._max_arcs = max_arcs
        self._forget()

    def run(self, data: bytes) -> list[int]:
        """Encode a single input of any length as token ids."""
        state, tokens = 0, []
        for symbol in chain(data, [_END_SYMBOL]):
            if len(self._arcs) >= self._max_arcs:
                candidates = self._guesses[state // _ALPHABET_SIZE]
                self._forget()
                state = self._state(candidates)
            state, start, length = self._arc(state + symbol)
            tokens += self._outputs[start : start + length]
        return tokens

    def run_all(self, inputs: pa.BinaryArray) -> pa.ListArray:
        """Encode each input as token ids. Short inputs, such as words, run in vectorised batches."""
        is_short = pc.binary_length(inputs).to_numpy() <= _LOCKSTEP_BYTES
        short_inputs = inputs.filter(is_short)
        long_inputs = inputs.filter(~is_short)
        parts = [
            self._run_in_lockstep(short_inputs.slice(offset, _LOCKSTEP_INPUTS))
            for offset in range(0, len(short_inputs), _LOCKSTEP_INPUTS)
        ]
        parts.append(
            pa.array(map(self.run, long_inputs.to_pylist()), pa.list_(pa.int32()))
        )
        indices = (
            np.where(
                is_short, np.cumsum(is_short), len(short_inputs) + np.cumsum(~is_short)
            )
            - 1
        )
        return pa.concat_arrays(parts).take(indices)

    @property
    def lookahead(self) -> int:
        """The maximum number of tokens buffered by any state built so far."""
        return max(
            len(tokens) for candidates in self._guesses for tokens, _ in candidates
        )

    def _run_in_lockstep(self, inputs: pa.BinaryArray) -> pa.ListArray:
        if len(self._arcs) >= self._max_arcs:
            self._forget()
        ends = np.cumsum(pc.binary_length(inputs).to_numpy())
        data = np.frombuffer(b"".join(inputs.to_numpy(zero_copy_only=False)), np.uint8)
        symbols = np.insert(data.astype(np.int32), ends, _END_SYMBOL)
        input_offsets = np.append(0, ends + np.arange(1, len(ends) + 1))
        starts, lengths = np.zeros((2, len(symbols)), np.int32)
        cursors = input_offsets[:-1]
        states = np.zeros(len(inputs), np.int32)
        while len(cursors):
            next_symbols = symbols[cursors]
            states, starts[cursors], lengths[cursors] = self._arcs_of(
                states + next_symbols
            )
            cursors = cursors[next_symbols != _END_SYMBOL] + 1
            states = states[next_symbols != _END_SYMBOL]
        output_offsets = np.append(0, np.cumsum(lengths))
        gather_indices = np.repeat(starts - output_offsets[:-1], lengths) + np.arange(
            output_offsets[-1]
        )
        tokens = np.frombuffer(self._outputs, np.int32)[gather_indices]
        return pa.ListArray.from_arrays(output_offsets[input_offsets], tokens)

    def _arcs_of(self, keys: np.ndarray) -> np.ndarray:
        """Look up arcs through a direct-mapped cache, returning target, offset and length rows."""
        entries = self._recent.take(keys % _ARC_CACHE_SIZE, axis=0)
        misses = np.flatnonzero(entries[:, 0] != keys)
        if len(misses):
            unique_keys, inverse = np.unique(keys[misses], return_inverse=True)
            arcs = np.array(
                [(key, *self._arc(key)) for key in unique_keys.tolist()], np.int32
            )
            self._recent[unique_keys % _ARC_CACHE_SIZE] = arcs
            entries[misses] = arcs[inverse]
        return entries.T[1:]

    def _arc(self, key: int) -> tuple[int, int, int]:
        if key not in self._arcs:
            state, symbol = divmod(key, _ALPHABET_SIZE)
            if symbol == _END_SYMBOL:
                candidates = self._guesses[state][-1:]
            else:
                candidates = self._advance(self._guesses[state], bytes([symbol]))
            prefix = commonprefix([tokens for tokens, _ in candidates])
            target = self._state(
                [(tokens[len(prefix) :], pending) for tokens, pending in candidates]
            )
            self._arcs[key] = (target, len(self._outputs), len(prefix))
            self._outputs.extend(prefix)
        return self._arcs[key]

    def _state(self, candidates: Sequence[Guess]) -> int:
        """Get or create a state id. Ids are spaced so that ``state + symbol`` is an arc key."""
        final_tokens = candidates[-1][0]
        if final_tokens not in self._states:
            self._states[final_tokens] = len(self._guesses) * _ALPHABET_SIZE
            self._guesses.append(tuple(candidates))
        return self._states[final_tokens]

    def _forget(self) -> None:
        self._arcs: dict[int, tuple[int, int, int]] = {}
        self._recent = np.full((_ARC_CACHE_SIZE, 4), -1, np.int32)
        self._outputs = array("i")
        self._states: dict[tuple[int, ...], int] = {}
        self._guesses: list[tuple[Guess, ...]] = []
        self._state([((), b"")])

    def _advance(self, candidates: tuple[Guess, ...], byte: bytes) -> list[Guess]:
        """Return the candidates still valid after ``byte``. Only the last ends a token with it."""
        incomplete, complete = [], []
        for tokens, pending in candidates:
            pending += byte
            if pending in self._unfinished:
                incomplete.append((tokens, pending))
            token = self._tokens.get(pending)
            if token is not None and (
                not tokens or self._stay_apart(tokens[-1], token)
            ):
                complete.append(((*tokens, token), b""))
        return incomplete + complete

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE would not merge across the boundary between two adjacent tokens.

        Undo the merges at the boundary, latest first, looking for a pair that would merge earlier.
        Equal-rank merges apply left to right, so one across the boundary takes priority over an
        equal merge on the right but not over one on the left.
        """
        merges, rank_limit = self._merges, math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if left in merges and (right not in merges or left > right):
                rank_limit, left = left, merges[left][1]
            elif right in merges:
                rank_limit, right = right + 1, merges[right][0]
            else:
                return True
        return False


class Utf8StreamDecoder:
    """Decodes UTF-8 incrementally, buffering an incomplete character at the end of a chunk.

    The state is the number of continuation bytes still expected and the valid range of the next
    one. Malformed bytes become U+FFFD, exactly as if the whole input were decoded at once.
    """

    # Valid second-byte ranges for the lead bytes that restrict them (Unicode, table 3-7).
    _NARROW = {
        0xE0: (0xA0, 0xBF),
        0xED: (0x80, 0x9F),
        0xF0: (0x90, 0xBF),
        0xF4: (0x80, 0x8F),
    }
    _ANY = (0x80, 0xBF)

    def __init__(self) -> None:
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Consume ``chunk`` and return the characters that are now complete."""
        data = self._held + chunk
        n_expected, (low, high), char_start = 0, self._ANY, 0
        # Any lead byte resets the state machine, so its state depends only on the last three bytes.
        for i in range(max(0, len(data) - 3), len(data)):
            byte = data[i]
            if n_expected and low <= byte <= high:
                n_expected, (low, high) = n_expected - 1, self._ANY
            elif 0xC2 <= byte <= 0xF4:
                n_expected = 1 + (byte >= 0xE0) + (byte >= 0xF0)
                char_start = i
                low, high = self._NARROW.get(byte, self._ANY)
            else:
                n_expected = 0
        complete_end = char_start if n_expected else len(data)
        self._held = data[complete_end:]
        return data[:complete_end].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer, returning U+FFFD if the input ended mid-character, else ``""``."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")
