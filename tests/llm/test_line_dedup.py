"""Test the Bloom filters, and compare line deduplication with a brute-force reference implementation."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from airshed.llm.bloom import DuplicateBloomFilter, may_contain
from airshed.llm.line_dedup import (
    LineRules,
    drop_repeated_lines,
    hash_keys,
    build_duplicate_filter,
)
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    collect_as_dicts,
    table,
    add_conflicting_columns,
)


def brute_force_line_dedup(rows: list[tuple], rules: LineRules) -> Counter:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    results = Counter()
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= rules.min_chars:
                doc_ids_by_line[normalize(line)].add(doc_id)
    select_owner = max if rules.newest_first else min
    owners = {
        line: select_owner(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= rules.min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None or owners.get(normalize(line), doc_id) == doc_id
        ]
        results[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


def test_bloom_filter_detects_duplicates_within_batch_across_batches_and_after_merge():
    hashes = np.random.default_rng(0).integers(2**64, size=4000, dtype=np.uint64)
    left_filter = DuplicateBloomFilter(1000)
    right_filter = DuplicateBloomFilter(1000)
    left_filter.add(np.concatenate([hashes[:2000], hashes[:100]]))
    left_filter.add(hashes[100:200])
    right_filter.add(np.concatenate([hashes[200:300], hashes[2000:]]))
    left_filter.merge(right_filter.used_words(0, 1000))
    is_candidate = may_contain(left_filter.twice, hashes)
    assert is_candidate[:300].all() and is_candidate[300:].mean() < 0.02


def test_duplicate_filter_has_low_false_positive_rate(spark, small_pieces):
    lines = [generate_text(10, seed) for seed in range(3000)]
    duplicate_filter = build_duplicate_filter(
        table(spark, enumerate(lines + lines[:50])).select("text"), LineRules()
    )
    is_candidate = may_contain(
        duplicate_filter, hash_keys([line.encode() for line in lines])
    )
    assert is_candidate[:50].all() and is_candidate[50:].mean() < 0.03


@pytest.mark.parametrize(
    "rules",
    [
        LineRules(newest_first=True),
        LineRules(max_filter_bytes=8),
        LineRules(min_chars=0, min_documents=2),
    ],
)
def test_line_dedup_matches_brute_force_despite_filter_false_positives(
    spark, small_pieces, rules
):
    rng = random.Random(1)
    shared_lines = [
        "é" * 40,
        "É" * 40,
        "é" * 39,
        "😀" * 39,
        "",
        "\u00a0" + "x" * 40,
        "x" * 40,
    ]
    shared_lines += [generate_text(9, seed) for seed in range(90)]
    transforms = (
        str,
        lambda line: f" \t{line}\r",
        lambda line: line.encode().upper().decode(),
    )
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choice(transforms)(line) for line in rng.choices(shared_lines, k=4)
            ),
        )
        for doc_id in range(120)
    ]
    rows += [(200 + i, "\n".join(shared_lines[:8])) for i in range(5)]
    rows += [
        (300, f"{shared_lines[7]}\nshort\n" * 20_000),
        (301, shared_lines[7]),
        (302, None),
        (303, ""),
        (None, shared_lines[7]),
    ]
    rows += [(400, f"{generate_text(9, 'own')}\n" * 9)] * 6 + [
        (201, f"another text\n{shared_lines[7]}")
    ]
    actual = collect_as_dicts(
        drop_repeated_lines(
            add_conflicting_columns(table(spark, rows), "n_lines"), rules
        )
    )
    assert Counter(
        (r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in actual
    ) == brute_force_line_dedup(rows, rules)
    assert preserves_conflicting_columns(actual)


def test_empty_input_returns_no_rows(spark):
    assert collect_as_dicts(drop_repeated_lines(table(spark, []))) == []
