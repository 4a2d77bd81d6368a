"""Test passage deduplication against a brute-force comparison of all sliding windows."""

import random
from collections import Counter

import pytest

from airshed.llm import joins
from airshed.llm.passage_dedup import drop_repeated_passages
from airshed.llm.suffixes import Anchors
from airshed.llm.words import Words
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    collect_as_dicts,
    table,
    add_conflicting_columns,
    words,
)


def assert_matches_brute_force(
    actual: list[dict], texts: dict[int, str | None], length: int
) -> None:
    tokens_by_doc = {
        doc_id: (text or "").encode().split() for doc_id, text in sorted(texts.items())
    }
    windows = [
        (doc_id, i, tuple(tokens[i : i + length]))
        for doc_id, tokens in tokens_by_doc.items()
        for i in range(len(tokens) - length + 1)
    ]
    counts = Counter(window for *_, window in windows)
    seen = set()
    repeated, removed = ({doc_id: set() for doc_id in texts} for _ in range(2))
    for doc_id, start, window in windows:
        repeated[doc_id].update(
            range(start, start + length) if counts[window] > 1 else ()
        )
        removed[doc_id].update(range(start, start + length) if window in seen else ())
        seen.add(window)
    assert {row["doc_id"] for row in actual} == set(texts)
    for row in actual:
        doc_id = row["doc_id"]
        for column, expected in (
            ("repeated_spans", repeated),
            ("removed_spans", removed),
        ):
            assert [
                i for span in row[column] for i in range(span["start"], span["end"])
            ] == sorted(expected[doc_id])
        assert (row["text"] or "").encode().split() == [
            w for i, w in enumerate(tokens_by_doc[doc_id]) if i not in removed[doc_id]
        ]


def test_anchors_are_sparse_and_cover_every_window():
    anchors = Anchors.of(
        Words.of(
            [
                generate_text(5000, 1).encode(),
                b"too short",
                generate_text(50, 2).encode(),
            ]
        ),
        50,
    )
    assert (anchors.before + anchors.after - 49).sum() == 4951 + 1
    assert len(anchors.row) < 5000 / 14 and set(anchors.row) == {0, 2}


def test_removes_later_occurrences_of_passages_with_at_least_fifty_words(spark):
    passage = generate_text(50, "passage")
    short_passage = generate_text(49, "near miss")
    texts = {
        1: f"Start {passage} end {short_passage} one",
        2: f"Before\n{passage.replace(' ', ' \t ')}\nafter {short_passage} two",
        3: passage.upper(),
        4: f"{generate_text(60_000, 4)} {passage} {generate_text(300, 'twice')} and {generate_text(300, 'twice')}",
        5: "echo " * 400,
        6: None,
        7: "",
        8: generate_text(80, 8),
        9: "x" * 300_000,
    }
    rows = [*texts.items(), (8, texts[8]), (None, passage)]
    actual = collect_as_dicts(
        drop_repeated_passages(
            add_conflicting_columns(table(spark, rows), "removed_spans")
        )
    )
    assert len(actual) == len(rows) and preserves_conflicting_columns(actual)
    assert_matches_brute_force([row for row in actual if row["doc_id"]], texts, 50)
    deduped_texts = {row["doc_id"]: row["text"] for row in actual}
    assert [deduped_texts[doc_id] for doc_id in (1, 2, 6, None)] == [
        texts[1],
        f"Before\n\nafter {short_passage} two",
        None,
        passage,
    ]


@pytest.mark.parametrize(("length", "block_size"), [(12, 512), (12, 3), (2, 5)])
def test_overlapping_passages_match_brute_force_regardless_of_block_size(
    spark, small_pieces, monkeypatch, length, block_size
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 0)
    rng = random.Random(block_size)
    source_words = words(150, "source")
    texts = {doc_id: " ".join(rng.choices("ab", k=60)) for doc_id in range(20)}
    for doc_id in range(20, 80):
        excerpts = (
            source_words[(start := rng.randrange(130)) : start + rng.randint(6, 20)]
            for _ in range(3)
        )
        texts[doc_id] = " ".join(
            word
            for excerpt in excerpts
            for word in [*excerpt, *words(rng.randrange(3), rng.random())]
        )
    actual_df = drop_repeated_passages(table(spark, texts.items()), length, block_size)
    assert_matches_brute_force(collect_as_dicts(actual_df), texts, length)


def test_empty_input_returns_no_rows(spark):
    assert collect_as_dicts(drop_repeated_passages(table(spark, []))) == []
