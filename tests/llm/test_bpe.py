"""Test the BPE transducer against tiktoken, and decoding against Python's built-in UTF-8 decoder."""

import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm import bpe
from airshed.llm.presets import multilingual_tokenizer
from airshed.llm.transducer import Transducer, pack_ids
from airshed.llm.utf8 import Utf8Stream
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    collect_as_dicts,
    table,
    add_conflicting_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXTS = (
    "",
    "It's 3.14159, isn't it?  \n\n\t I'LL see\r\n ",
    "<|endoftext|> \x00\x1c\x85\u00a0\u2028 \ufeff",
    "日本語のテキスト 👩‍👩‍👧 e\u0301 Ελληνικά עברית",
    "=" * 3001 + " " * 500 + "a" * 20_001,
    generate_text(200_000, "long"),
)


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer() -> bpe.Tokenizer:
    return multilingual_tokenizer()


@pytest.fixture(scope="module")
def library(tokenizer) -> tiktoken.Encoding:
    return build_tiktoken_encoding(tokenizer.ranks)


@given(
    text=st.text(st.characters(exclude_categories=["Cs", "Cn"]))
    | st.text(" \n\t'stdlretheinang09.é")
)
@settings(deadline=None, database=None, max_examples=300)
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, library, text):
    ids = tokenizer.encode(text)
    assert ids.tolist() == library.encode_ordinary(text)
    assert (
        "".join(tokenizer.decode_stream([token] for token in ids))
        == tokenizer.decode(ids)
        == text
    )


@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=40),
    st.text("abc", max_size=60),
)
@settings(deadline=None, database=None, max_examples=300)
def test_encoding_matches_tiktoken_with_unreachable_tokens_and_arbitrary_ranks(
    tokens, text
):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    tokenizer = bpe.Tokenizer(ranks)
    reference = build_tiktoken_encoding(ranks)
    for sample in (text, "".join(tokens), *tokens):
        assert tokenizer.encode(sample).tolist() == reference.encode_ordinary(sample)


def test_transducer_state_is_bounded_and_safe_to_evict(tokenizer, library):
    transducer = Transducer(tokenizer.ranks)
    transducer.encode(b"ab" * 50)
    n_arcs = transducer.n_arcs
    transducer.encode(b"ab" * 50_000)
    assert transducer.n_arcs == n_arcs < 50

    capped = Transducer(tokenizer.ranks, max_arcs=20)
    word = "".join(random.Random(1).choices("etaoinshr", k=3000))
    assert (
        capped.encode(word.encode()) == pack_ids(library.encode_ordinary(word))
        and capped.n_arcs <= 20
    )


@given(
    st.lists(
        st.lists(
            st.sampled_from(b"a\x80\x8f\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff")
        ).map(bytes)
    )
)
@settings(deadline=None, database=None, max_examples=500)
def test_streaming_decode_matches_full_decode_for_any_chunking(chunks):
    stream = Utf8Stream()
    assert "".join(map(stream.feed, chunks)) + stream.finish() == b"".join(
        chunks
    ).decode(errors="replace")


def test_streaming_decode_buffers_only_incomplete_characters():
    chunks = bpe.Tokenizer(BYTE_RANKS).decode_stream([byte] for byte in "a€é".encode())
    assert list(chunks) == ["a", "", "", "€", "", "é", ""]


@pytest.mark.parametrize("packed", [False, True])
def test_encode_decode_round_trips_every_row(
    spark, small_pieces, tokenizer, library, packed
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (1, EDGE_CASE_TEXTS[1]), (None, None)]
    docs_df = add_conflicting_columns(
        table(spark, rows).selectExpr("*", "coalesce(text, '') AS original"),
        "token_ids",
        "N_TOKENS",
    )
    actual = collect_as_dicts(
        bpe.decode(bpe.encode(docs_df, tokenizer, packed, round_trip=True), tokenizer)
    )
    assert len(actual) == len(rows) and preserves_conflicting_columns(actual)
    for row in actual:
        ids = library.encode_ordinary(row["original"])
        expected = (
            b"".join(token.to_bytes(4, "little") for token in ids) if packed else ids
        )
        assert (row["token_ids"], row["n_tokens"], row["text"]) == (
            expected,
            len(ids),
            row["original"],
        )
        assert row["decoded_text"] == row["original"]


def test_invalid_token_ids_decode_to_replacement_characters(spark):
    # Synthetic token ID lists, deliberately corrupted.
    rows = [(0, None), (1, []), (2, [97, None, -1, 256, 98]), (3, [0xE2, 0x82])]
    decoded_df = bpe.decode(
        table(spark, rows, "doc_id INT, token_ids ARRAY<INT>"),
        bpe.Tokenizer(BYTE_RANKS),
    )
    assert {row["doc_id"]: row["text"] for row in collect_as_dicts(decoded_df)} == {
        0: None,
        1: "",
        2: "a���b",
        3: "�",
    }


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark, tokenizer):
    assert (
        collect_as_dicts(bpe.decode(bpe.encode(table(spark, []), tokenizer), tokenizer))
        == []
    )
    with pytest.raises(ValueError):
        bpe.Tokenizer({b"a": 0})
