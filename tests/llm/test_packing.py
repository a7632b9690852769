from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridmarket.llm import queries
from gridmarket.llm.bin_packing import (
    build_linear_groups,
    plan_packing,
    solve_configuration_lp,
)
from gridmarket.llm.encoding import DEFAULT_TOKENIZER_FILE, Encoder
from gridmarket.llm.packing import pack_documents, place_pieces
from tests.llm.texts import (
    documents,
    preserves_colliding_columns,
    make_text,
    with_colliding_columns,
)

# Fragments that exercise word-boundary edge cases in pre-tokenization.
FRAGMENTS = [
    *"aZé漢😀1٣.'’- \n\t\r\x00\x1c\x85\xa0  　́",
    *("'s", "'ll", "the", "  ", "<|endoftext|>"),
]


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(texts: list[str | None], capacity: int) -> list[list[list[int]]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    pieces = []
    for encoding in tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    ):
        ids = [*encoding.ids, 2]
        first_length = len(ids) % capacity or capacity
        full_pieces = (
            ids[i : i + capacity] for i in range(first_length, len(ids), capacity)
        )
        pieces.append([ids[:first_length], *full_pieces])
    return pieces


def check_and_count_sequences(
    placements: list[tuple[int, int, int]], capacity: int
) -> int:
    """Assert that (sequence, offset, length) placements are contiguous and within capacity.

    Return the number of sequences used.
    """
    end_offsets = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == end_offsets[sequence] and offset + length <= capacity
        end_offsets[sequence] += length
    return len(end_offsets)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)
    ]
    packed = Encoder.load(get_tokenizer_path(name)).encode(
        pa.array(texts).cast(pa.binary())[1:]
    )
    expected = Tokenizer.from_file(get_tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    actual = [np.frombuffer(ids, "<u4").tolist() for ids in packed.to_pylist()]
    assert actual == [encoding.ids for encoding in expected[1:]]


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 30)),
    st.integers(1, 12),
    st.sampled_from([0, 0.1, 0.25, 0.5]),
)
def test_plan_places_each_piece_exactly_once(counts, groups, small_share):
    plan = plan_packing(counts, 40, groups, small_share)
    positions, ranks = [], []
    for placement in plan.placements:
        for i in range(placement.n_pieces):
            sequence, slot = divmod(i, placement.per_sequence)
            offset = placement.offset + slot * placement.length
            positions.append(
                (placement.first_sequence + sequence, offset, placement.length)
            )
            ranks.append((placement.length, placement.first_rank + i))
    assert sorted(ranks) == [
        (size, n) for size in sorted(counts) for n in range(counts[size])
    ]
    assert check_and_count_sequences(positions, 40) == plan.n_sequences


def test_linear_groups_have_equal_counts_and_round_lengths_up():
    assert build_linear_groups({90: 1, 80: 3, 70: 1, 60: 4}, groups=3) == {
        90: {90: 1, 80: 2},
        80: {80: 1, 70: 1, 60: 1},
        60: {60: 3},
    }


def test_configuration_lp_solves_textbook_cutting_stock_problem():
    sizes = np.array([45, 36, 31, 14])
    demands = np.array([97.0, 610, 395, 211])
    solution = solve_configuration_lp(sizes, demands, 100)
    assert sum(count for _, count in solution) == pytest.approx(452.25)
    assert sum(
        configuration * count for configuration, count in solution
    ) == pytest.approx(demands)


def test_configuration_lp_finds_optimum_missed_by_best_fit():
    counts = {length: n * 10**9 for length, n in {51: 6, 27: 6, 26: 6, 23: 12}.items()}
    assert plan_packing(counts, 100, small_share=1).n_sequences == 11 * 10**9
    assert plan_packing(counts, 100, groups=5, small_share=0.2).n_sequences == 9 * 10**9


def test_plan_for_trillion_pieces_is_compact_and_near_optimal():
    counts = {length: int(3e9 * math.exp(-length / 400)) for length in range(1, 1_025)}
    plan = plan_packing(counts, 1_024)
    n_tokens = sum(length * n for length, n in counts.items())
    assert len(plan.placements) < 10_000 and plan.n_sequences < 1.002 * n_tokens / 1_024


def test_sample_matches_reference_tokenizer_with_low_padding(
    spark, sample, sample_texts
):
    rows = queries.packed_pieces(spark, sample).collect()
    assert sorted(row[:5] for row in rows) == sorted(
        (
            doc_id,
            n,
            sum(map(len, pieces[:n])),
            len(ids),
            zlib.crc32(np.array(ids, "<u4")),
        )
        for doc_id, pieces in zip(
            sample_texts, expected_pieces(list(sample_texts.values()), 1_024)
        )
        for n, ids in enumerate(pieces)
    )
    n_sequences = check_and_count_sequences(
        [(r.sequence_id, r.offset, r.length) for r in rows], 1_024
    )
    assert n_sequences <= 1.005 * sum(row.length for row in rows) / 1_024


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, make_text(1, 50_000)),
        *[(4, "same")] * 300,
    ]
    rows += [(n, " a" * n) for n in (62, 63, 64, 127)]
    packed = pack_documents(
        with_colliding_columns(documents(spark, rows)), Encoder.load(), 2, 64
    ).collect()
    actual = Counter(
        (doc_id, tuple(row.token_ids[start:end]))
        for row in packed
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None]
        )
    )
    expected = zip(rows, expected_pieces([text for _, text in rows], 64))
    assert actual == Counter(
        (doc_id, tuple(ids)) for (doc_id, _), pieces in expected for ids in pieces
    )
    assert max(len(row.token_ids) for row in packed) == 64
    assert len({row.sequence_id for row in packed}) == len(packed)
    assert pack_documents(documents(spark, []), Encoder.load(), 2).collect() == []


def test_place_pieces_preserves_columns_and_rejects_oversized_pieces(spark):
    pieces = with_colliding_columns(
        spark.range(1, 9).selectExpr("id AS length", "0 AS rank", "0 AS draw")
    )
    assert preserves_colliding_columns(place_pieces(pieces, 8))
    with pytest.raises(ValueError, match="lengths from 1 to 7"):
        place_pieces(pieces, 7)
