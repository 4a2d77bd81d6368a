"""Source mixing to target weights using hierarchical token budgets.

Spark counts the tokens in each leaf of the recipe tree, and :mod:`airshed.llm.budgets` allocates each leaf a budget.
A leaf's documents are repeated over epochs, each in a different seeded order, and the mix samples the shortest prefix
that meets the budget. The cutoff is found by iteratively refining a histogram of the sampling key, so no leaf is
sorted or collected and no text is shuffled. Only a few numbers per leaf are collected to the driver.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lit,
    regexp_count,
    sequence,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed.llm.budgets import WILDCARD, Leaf, Recipe
from airshed.llm.joins import left_join_as_struct, text_of
from airshed.operators.frames import aggregate, with_columns
from airshed.sources.scratch import stage

HISTOGRAM_BITS = 8

_LEAF_KEY = ("lang", "source")


def count_words(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Return null for null input."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))


def mix_sources(
    docs: DataFrame, recipe: Recipe, n_tokens: Column | None = None
) -> DataFrame:
    """Return each sampled row once per zero-based ``epoch`` that includes it, with its ``domain`` and ``n_tokens``.

    The ``lang`` and ``source`` columns are required; nulls map to ``WILDCARD``. ``n_tokens`` defaults to the word
    count, and null or negative counts are treated as 0. Documents are never split, so a leaf may exceed its budget by
    less than the size of its last document. Rows with the same id and leaf are sampled together. Rows with a null id
    and leaves with no tokens are excluded. If the tree cannot meet the total budget, all available data is used.
    """
    spark = docs.sparkSession
    domain_by_source = {
        source: name
        for name, domain in recipe.domains.items()
        for source in domain.sources
    }
    leaf_key = {
        "lang": _name_or_wildcard(docs["lang"], list(recipe.languages)),
        "source": _name_or_wildcard(docs["source"], list(domain_by_source)),
    }
    token_count = greatest(
        count_words(text_of(docs)) if n_tokens is None else n_tokens, lit(0)
    ).cast("long")
    docs_with_id = docs.where("doc_id IS NOT NULL")
    doc_id = docs["doc_id"].cast("long")

    doc_sizes = stage(
        docs_with_id.select(*leaf_key.values(), doc_id, token_count).toDF(
            *_LEAF_KEY, "id", "n_tokens"
        )
    )
    leaf_stats = aggregate(
        doc_sizes, _LEAF_KEY, {"n_tokens": "sum(n_tokens)", "n_rows": "count(*)"}
    ).collect()
    tokens_by_leaf = {
        Leaf(domain_by_source[row.source], row.lang, row.source): row.n_tokens
        for row in leaf_stats
        if row.source in domain_by_source and row.lang in recipe.languages
    }
    epochs_by_leaf = {
        leaf: divmod(budget, tokens_by_leaf[leaf])
        for leaf, budget in recipe.budgets(tokens_by_leaf).items()
    }
    cutoffs = _find_sampling_cutoffs(
        doc_sizes,
        epochs_by_leaf,
        recipe.seed,
        max((row.n_rows for row in leaf_stats), default=0),
    )

    plan = [
        (*leaf, full_epochs, cutoffs.get((leaf.lang, leaf.source)))
        for leaf, (full_epochs, _) in epochs_by_leaf.items()
    ]
    schema = (
        "domain STRING, lang STRING, source STRING, whole_epochs INT, cutoff BIGINT"
    )
    joined, plan_col = left_join_as_struct(
        docs_with_id, _broadcast_leaf_table(spark, plan, schema), leaf_key
    )
    full_epochs = col(plan_col)["whole_epochs"]
    cutoff = col(plan_col)["cutoff"]
    n_epochs = full_epochs + when(
        _sampling_key(recipe.seed, full_epochs, doc_id) <= cutoff, 1
    ).otherwise(0)
    sampled = joined.where(n_epochs > 0).withColumns(
        {"domain": col(plan_col)["domain"], "n_tokens": token_count}
    )
    return sampled.withColumn("epoch", explode(sequence(lit(0), n_epochs - 1))).drop(
        plan_col
    )


def _name_or_wildcard(value: Column, names: Sequence[str]) -> Column:
    return when(value.cast("string").isin(names), value.cast("string")).otherwise(
        WILDCARD
    )


def _sampling_key(seed: int, epoch: Column, doc_id: Column) -> Column:
    """Return the seeded hash that orders documents within an epoch."""
    return xxhash64(lit(seed), epoch, doc_id)


def _broadcast_leaf_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a broadcast table with at most one row per leaf, so its size is bounded by the recipe."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return broadcast(spark.createDataFrame(table))


def _find_sampling_cutoffs(
    doc_sizes: DataFrame,
    epochs_by_leaf: Mapping[Leaf, tuple[int, int]],
    seed: int,
    max_leaf_rows: int,
) -> dict[tuple[str, str], int]:
    """Find the largest sampling key to include in each leaf's partial epoch, given that epoch and its token budget.

    Each pass sums the tokens by a longer bit prefix of the sampling key and keeps the bin in which the budget is
    reached. The final pass, over a few hundred documents per leaf, uses all 64 bits.
    """
    schema = "lang STRING, source STRING, epoch INT, needed BIGINT, prefix BIGINT"
    search_state = [
        (leaf.lang, leaf.source, epoch, remaining_tokens, None)
        for leaf, (epoch, remaining_tokens) in epochs_by_leaf.items()
        if remaining_tokens
    ]
    sampling_key = _sampling_key(seed, col("epoch"), col("id"))
    matches_prefix = lit(True)
    for bits in [
        *range(HISTOGRAM_BITS, max_leaf_rows.bit_length(), HISTOGRAM_BITS),
        64,
    ]:
        key_prefix = shiftright(sampling_key, 64 - bits)
        candidates = doc_sizes.join(
            _broadcast_leaf_table(doc_sizes.sparkSession, search_state, schema),
            list(_LEAF_KEY),
        ).where(matches_prefix)
        binned = candidates.withColumn("bin", key_prefix)
        histogram = aggregate(
            binned, [*_LEAF_KEY, "epoch", "needed", "bin"], {"n": "sum(n_tokens)"}
        )
        remaining_budgets = with_columns(
            histogram,
            {
                "needed": "needed + n - sum(n) OVER (PARTITION BY lang, source ORDER BY bin)"
            },
        )
        search_state = (
            remaining_budgets.where("needed BETWEEN 1 AND n").drop("n").collect()
        )
        matches_prefix = key_prefix == col("prefix")
    return {(row.lang, row.source): row.bin for row in search_state}
