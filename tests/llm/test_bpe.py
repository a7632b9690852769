from __future__ import annotations

import base64
import hashlib
import os
import sys
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gridmarket.llm import bpe, queries
from gridmarket.llm.transducer import Transducer, Utf8StreamDecoder, compile_merges
from tests.llm.texts import by_id, documents, make_text, with_colliding_columns

BORDERLINE_BYTES = b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc3\xe0\xed\xf0\xf4\xff"


def load_ranks(filename: str) -> dict[bytes, int]:
    lines = Path(os.environ["TOKENIZER_DIR"], filename).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def make_reference_encoder(ranks: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return load_ranks(bpe.DEFAULT_RANKS_FILE)


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer.load()


@pytest.mark.parametrize(
    "name", [bpe.DEFAULT_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(name):
    tokenizer = bpe.Tokenizer(load_ranks(name))
    reference_encode = make_reference_encoder(load_ranks(name))
    fragments = [
        *"aaeeinst -=.\n\t'0é漢😀\x1c\x85\xa0\u0301",
        "the",
        "'ll",
        "ing",
        "<|endoftext|>",
    ]
    repeat_counts = st.sampled_from([1, 1, 2, 3, 70])

    @settings(max_examples=300, deadline=None, derandomize=True)
    @given(st.lists(st.lists(st.tuples(st.sampled_from(fragments), repeat_counts))))
    def check_round_trip(text_specs):
        texts = [
            "".join(fragment * count for fragment, count in spec) for spec in text_specs
        ]
        token_ids = tokenizer.encode(texts)
        assert token_ids.to_pylist() == list(map(reference_encode, texts))
        assert tokenizer.decode(token_ids) == texts

    check_round_trip()


def test_pretokenization_matches_tiktoken_for_all_assigned_characters(tokenizer, ranks):
    assigned_chars = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(sys.maxunicode)))
    )
    # "'s" is one token after a letter or number, but a preceding symbol absorbs the apostrophe.
    texts = ["'s".join(chars) + "'s" for chars in batched(assigned_chars, 100)]
    reference_encode = make_reference_encoder(ranks)
    for text, token_ids in zip(texts, tokenizer.encode(texts).to_pylist()):
        assert token_ids == reference_encode(text), f"from U+{ord(text[0]):04X}"


@pytest.mark.parametrize("max_arcs", [50, 100_000])
def test_lookahead_is_bounded_and_cache_eviction_preserves_output(ranks, max_arcs):
    transducer = Transducer(ranks, compile_merges(ranks), max_arcs)
    reference_encode = make_reference_encoder(ranks)
    pieces = ["a" * 3_001, "=" * 1_999, make_text(1, 200).replace(" ", ""), "short"]
    actual = transducer.run_all(pa.array(pieces, pa.binary()))
    assert actual.to_pylist() == list(map(reference_encode, pieces))
    assert transducer.lookahead < 12


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(st.lists(st.sampled_from(BORDERLINE_BYTES), max_size=4)))
def test_streaming_utf8_decode_matches_one_shot_decode(chunks):
    decoder = Utf8StreamDecoder()
    text = "".join(decoder.feed(bytes(chunk)) for chunk in chunks) + decoder.close()
    assert text == bytes(sum(chunks, [])).decode(errors="replace")


def test_decode_stream_buffers_incomplete_characters(tokenizer, ranks):
    chunks = [[ranks[bytes([byte])]] for byte in "a😀".encode()]
    assert list(tokenizer.decode_stream(chunks)) == ["a", "", "", "", "😀", ""]


def test_sample_token_digests_match_tiktoken(spark, sample, sample_texts, ranks):
    actual = by_id(queries.token_digests(spark, sample))
    reference_encode = make_reference_encoder(ranks)
    assert len(actual) == len(sample_texts)
    for doc_id, text in sample_texts.items():
        token_ids = reference_encode(text)
        serialized_ids = " ".join(map(str, token_ids))
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (serialized_ids, text)
        )
        assert tuple(actual[doc_id]) == (doc_id, len(token_ids), *digests)


def test_edge_case_rows(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "né 😀"),
        *[(3, "twice")] * 2,
        (4, "long é " * 300_000),
    ]
    docs_df = with_colliding_columns(documents(spark, rows))
    decoded_df = bpe.decode_documents(
        bpe.encode_documents(docs_df, tokenizer), tokenizer
    )
    assert list(map(tuple, decoded_df.collect())) == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert bpe.round_trip_documents(docs_df, tokenizer).filter(
        "is_lossless"
    ).count() == len(rows)
    assert bpe.round_trip_documents(documents(spark, []), tokenizer).collect() == []

    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS STRING) AS text")
    assert bpe.round_trip_documents(malformed_df, tokenizer).first()[2:] == (
        "a\ufffd",
        False,
    )
    token_rows = [(1, None), (2, [64, None, -5, 10**6])]
    invalid_tokens_df = spark.createDataFrame(
        token_rows, "doc_id long, token_ids array<int>"
    )
    texts = [
        row.text for row in bpe.decode_documents(invalid_tokens_df, tokenizer).collect()
    ]
    assert texts == ["", "a" + "\ufffd" * 3]
