"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airshed.schemas import column_names
from tests.builders import frame

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"
# Names that collide with the operators' internal columns, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "version",
        "found",
        "Result",
        "lines",
        "root",
        "bucket",
        "count",
        "size",
        "digest",
        "vector",
        "scope",
    ),
    *(
        "x",
        "n_rows",
        "whole_epochs",
        "action",
        "address",
        "matches",
        "ids",
        "a.b",
        "odd name",
    ),
)
SYLLABLES = {
    "north": ("th", "er", "ing", "st", "ow", "ed", "wh", "ly", "ea"),
    "south": ("ca", "lo", "mi", "ña", "do", "que", "ro", "ta", "es"),
    "east": ("ко", "ра", "ни", "ст", "ов", "ле", "да", "щи", "мо"),
    "west": ("zy", "kj", "üx", "bv", "gø", "pf", "uu", "jy", "xk"),
}


def words(n_words: int, seed: object, language: str = "north") -> list[str]:
    """Generate ``n_words`` random words in a synthetic language."""
    rng = random.Random(f"{seed} {language}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: object, language: str = "north") -> str:
    """Return the output of :func:`words` as a single space-separated line."""
    return " ".join(words(n_words, seed, language))


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a three-partition DataFrame from tuples, filling missing trailing columns with nulls."""
    columns = column_names(schema)
    return frame(spark, [dict(zip(columns, row)) for row in rows], schema).repartition(
        3
    )


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add a constant string column for each name in ``CONFLICTING_COLUMN_NAMES`` and ``extra_columns``."""
    return df.withColumns(
        dict.fromkeys((*CONFLICTING_COLUMN_NAMES, *extra_columns), lit("extra"))
    )


def collect_as_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return df.toArrow().to_pylist()


def preserves_conflicting_columns(rows: Iterable[dict]) -> bool:
    """Return whether every row retains the ``CONFLICTING_COLUMN_NAMES`` values from :func:`add_conflicting_columns`."""
    return all(
        row[name] == "extra" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def find_component_roots(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}
