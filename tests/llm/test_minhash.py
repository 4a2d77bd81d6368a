"""Test MinHash near-duplicate clusters against brute-force pairwise Jaccard similarity."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from airshed.llm.buckets import build_cross_group_tiles, find_shared_buckets
from airshed.llm.minhash import (
    MinHashOptions,
    drop_near_duplicates,
    find_near_duplicates,
    filter_candidate_pairs,
)
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    collect_as_dicts,
    find_component_roots,
    table,
    add_conflicting_columns,
    words,
)


def get_shingles(text: str | None, size: int) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, 1))
    } - {()}


def brute_force_near_dedup(rows: list[tuple], shingle_size: int) -> Counter:
    shingle_sets = [(doc_id, get_shingles(text, shingle_size)) for doc_id, text in rows]
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in shingle_sets
            if shingles and doc_id is not None
        ],
        2,
    )
    roots = find_component_roots(
        dict(shingle_sets),
        [(a, b) for (a, x), (b, y) in pairs if 100 * len(x & y) >= 80 * len(x | y)],
    )
    return Counter(
        (doc_id, len(shingles), roots[doc_id], doc_id == roots[doc_id])
        for doc_id, shingles in shingle_sets
    )


def replace_random_words(
    base_words: list[str], n_edits: int, rng: random.Random
) -> str:
    edit_positions = set(rng.sample(range(len(base_words)), n_edits))
    return " ".join(
        f"edit{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(base_words)
    )


def test_pruning_bound_is_where_posterior_crosses_miss_probability():
    options = MinHashOptions(miss_probability=1e-3)
    grid = np.linspace(0, 1, 200_001)

    def posterior_above_threshold(n_matches: int, n_compared: int) -> float:
        density = grid**n_matches * (1 - grid) ** (n_compared - n_matches)
        return density[grid >= options.threshold].sum() / density.sum()

    for n_compared in (32, 96, 160):
        min_matches = options.fewest_matches(n_compared)
        assert (
            posterior_above_threshold(min_matches - 1, n_compared)
            < 1e-3
            <= posterior_above_threshold(min_matches, n_compared)
        )


@pytest.mark.parametrize(
    ("similarity", "batches", "n_left"), [(0.8, 5, 2000), (0.45, 5, 0), (0.1, 1, 0)]
)
def test_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs_early(
    similarity, batches, n_left
):
    signatures = np.random.default_rng(0).random((2001, 160)) > similarity
    signatures[0] = False
    min_matches = {
        end: MinHashOptions().fewest_matches(end)
        for end in range(32, 32 * batches + 1, 32)
    }
    assert (
        len(
            filter_candidate_pairs(
                signatures, np.zeros(2000, int), np.arange(1, 2001), min_matches
            )[0]
        )
        == n_left
    )


@pytest.mark.parametrize(("size", "block_size"), [(4, 256), (5, 6)])
def test_clusters_match_brute_force(spark, small_pieces, size, block_size):
    rng = random.Random(size)
    chain_words = words(400, "chain")
    unique_words = [f"w{i}" for i in range(99 + size)]
    texts = [
        *(replace_random_words(words(150, "tight"), 1, rng) for _ in range(60)),
        *(
            replace_random_words(words(120, "loose"), rng.randint(1, 5), rng)
            for _ in range(50)
        ),
        *(replace_random_words(words(80, i // 2), i % 2 * 2, rng) for i in range(40)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)),
        *(
            f"{generate_text(60, 'shared')} {generate_text(rng.randint(3, 30), seed)}"
            for seed in range(30)
        ),
        *[generate_text(30, "copied")] * 100,
        *(
            " ".join(part)
            for part in (unique_words, unique_words[:-20], unique_words[21:])
        ),
        *(
            None,
            None,
            "",
            " \n\t",
            "One two",
            "one\x0bTWO ",
            "one",
            "É b",
            "é b",
            "a\u00a0b",
            "a b",
        ),
        *("go " * 50, "go " * 9),
        *(
            generate_text(50_000, "long"),
            generate_text(49_000, "long"),
            "x" * 100_000,
            "X" * 100_000,
            "x" * 100_001,
        ),
    ]
    rows = list(zip(rng.sample(range(-50, 5000), len(texts)), texts))
    rows += [rows[0], (rows[1][0], rows[70][1]), (None, texts[0])]
    options = MinHashOptions(shingle_words=size, block_size=block_size)
    actual_df = find_near_duplicates(
        add_conflicting_columns(table(spark, rows), "kept", "signature"), options
    )
    assert Counter(map(tuple, actual_df.collect())) == brute_force_near_dedup(
        rows, size
    )


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(100, 1)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (9, None),
        (8, None),
        (None, text),
        (None, text),
    ]
    actual = collect_as_dicts(
        drop_near_duplicates(add_conflicting_columns(table(spark, rows), "kept"))
    )
    assert Counter(row["doc_id"] for row in actual) == {
        3: 1,
        8: 1,
        9: 1,
        None: 2,
    } and preserves_conflicting_columns(actual)


def test_duplicate_id_tiebreak_is_independent_of_row_order(spark):
    rows = [(1, "a"), (1, None), (1, "b"), (2, "d"), (2, None), (2, "c")]
    actual = collect_as_dicts(
        drop_near_duplicates(add_conflicting_columns(table(spark, rows), "place"))
    )
    assert sorted((row["doc_id"], row["text"], row["place"]) for row in actual) == [
        (1, "b", "extra"),
        (2, "d", "extra"),
    ]


def test_bucket_with_large_merged_group_splits_into_tiles_of_linear_total_size(spark):
    buckets_df = find_shared_buckets(
        spark.range(5003).selectExpr("id", "0 AS band", "7L AS bucket")
    )
    groups_df = spark.range(1, 5000).selectExpr("id", "0L AS group_id")
    tiles_df = build_cross_group_tiles(buckets_df, groups_df, spark.range(5003), 100)
    tile_sizes = [row["count"] for row in tiles_df.groupBy("tile").count().collect()]
    assert max(tile_sizes) < 150 and sum(tile_sizes) == 5000 + 3 * 51


def test_empty_input_returns_no_rows(spark):
    assert collect_as_dicts(drop_near_duplicates(table(spark, []))) == []
