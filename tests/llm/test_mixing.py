"""Test token budgets against hand-computed values, and sampling against a sequential scan of each leaf's epochs."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from airshed.llm.budgets import WILDCARD, Domain, Leaf, Recipe, allocate_budget
from airshed.llm.mixing import mix_sources
from tests.llm.corpus import (
    preserves_conflicting_columns,
    collect_as_dicts,
    table,
    add_conflicting_columns,
)

RECIPE = Recipe(
    {
        "web": Domain(1, {"crawl": 1, "forum": 1, "spam": 0}),
        "books": Domain(1, {WILDCARD: 1}),
    },
    {"en": 1, WILDCARD: 1},
    total_tokens=800,
)
LEAVES = (
    Leaf("web", "en", "forum"),
    Leaf("web", "en", "crawl"),
    Leaf("web", WILDCARD, "crawl"),
    Leaf("books", "en", WILDCARD),
)


@pytest.mark.parametrize(
    ("tokens", "max_epochs", "budgets"),
    [
        ((999, 999, 999, 999), 1, (100, 100, 200, 400)),
        ((10, 999, 999, 999), 1, (10, 190, 200, 400)),
        ((10, 999, 999, 999), 3, (30, 170, 200, 400)),
        ((10, 20, 999, 999), 1, (10, 20, 370, 400)),
        ((10, 20, 30, 999), 1, (10, 20, 30, 740)),
        ((10, 20, 30, 40), 2, (20, 40, 60, 80)),
    ],
)
def test_unused_budget_is_reallocated_to_siblings_first(tokens, max_epochs, budgets):
    assert replace(RECIPE, max_epochs=max_epochs).budgets(
        dict(zip(LEAVES, tokens))
    ) == dict(zip(LEAVES, budgets))


@given(
    st.integers(0, 500),
    st.dictionaries(
        st.text(max_size=2), st.tuples(st.floats(0.01, 9), st.integers(1, 200))
    ),
)
@settings(deadline=None, database=None)
def test_allocations_sum_to_budget_and_follow_weights_up_to_capacity(budget, siblings):
    weights, capacity = (
        {name: entry[i] for name, entry in siblings.items()} for i in range(2)
    )
    shares = allocate_budget(budget, weights, capacity)
    assert sum(shares.values()) == min(budget, sum(capacity.values()))
    tokens_per_weight = max(
        ((shares[name] - 1) / weights[name] for name in shares), default=0
    )
    for name, share in shares.items():
        assert (
            share == capacity[name]
            or tokens_per_weight * weights[name] - 1 <= share < capacity[name]
        )


@pytest.mark.parametrize("seed", [1, 2])
def test_selects_shortest_epoch_prefix_that_meets_each_leaf_budget(
    spark, small_pieces, seed
):
    sources = ("crawl",) * 20 + ("forum", "spam", "novels", None)
    langs = ("en",) * 5 + ("de", None)
    rows = [
        (
            doc_id,
            "w\n " * (doc_id % 11) or None,
            langs[doc_id % 7],
            sources[doc_id % 24],
        )
        for doc_id in range(3000)
    ]
    recipe = replace(RECIPE, total_tokens=7000, max_epochs=3, seed=seed)
    docs_df = add_conflicting_columns(
        table(spark, [*rows, (None, "no id", "en", "crawl")]),
        "epoch",
        "domain",
        "cutoff",
    )
    actual = collect_as_dicts(mix_sources(docs_df, recipe))

    hashes_df = spark.range(3000).selectExpr(
        "id", *(f"xxhash64({seed}, {epoch}, id)" for epoch in range(3))
    )
    sort_keys = {doc_id: hashes for doc_id, *hashes in hashes_df.collect()}
    ids_by_leaf = defaultdict(list)
    expected = []
    for doc_id, _, lang, source in rows:
        domain, source_key = (
            ("web", source)
            if source in RECIPE.domains["web"].sources
            else ("books", WILDCARD)
        )
        ids_by_leaf[
            Leaf(domain, lang if lang == "en" else WILDCARD, source_key)
        ].append(doc_id)
    for leaf, budget in recipe.budgets(
        {leaf: sum(doc_id % 11 for doc_id in ids) for leaf, ids in ids_by_leaf.items()}
    ).items():
        for epoch, _, doc_id in sorted(
            (epoch, sort_keys[doc_id][epoch], doc_id)
            for epoch in range(3)
            for doc_id in ids_by_leaf[leaf]
        ):
            if budget > 0 and doc_id % 11:
                expected.append((doc_id, epoch, leaf.domain, doc_id % 11))
                budget -= doc_id % 11
    sampled = [
        (row["doc_id"], row["epoch"], row["domain"], row["n_tokens"])
        for row in actual
        if row["n_tokens"]
    ]
    assert (
        sorted(sampled) == sorted(expected)
        and {entry[1] for entry in sampled} == {0, 1, 2}
        and preserves_conflicting_columns(actual)
    )


def test_uses_precomputed_token_counts_with_oversized_document_and_duplicate_rows(
    spark,
):
    rows = [
        (1, "", "en", "crawl", 10**12),
        (2, "", "en", "forum", None),
        *[(3, "", "en", "novels", 500)] * 2,
    ]
    actual = collect_as_dicts(
        mix_sources(table(spark, rows), RECIPE, n_tokens=col("n_chars"))
    )
    assert Counter((row["doc_id"], row["n_tokens"]) for row in actual) == {
        (1, 10**12): 1,
        (3, 500): 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert collect_as_dicts(mix_sources(table(spark, []), RECIPE)) == []


@pytest.mark.parametrize(
    "change",
    [
        {"max_epochs": 0},
        {"languages": {"en": -1}},
        {"domains": dict.fromkeys("ab", Domain(1, {"same": 1}))},
    ],
)
def test_rejects_invalid_recipes(change):
    with pytest.raises(ValueError):
        replace(RECIPE, **change)
