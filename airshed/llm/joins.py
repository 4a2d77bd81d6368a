"""Helpers for joining small per-document results back to wide document rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

# A hash table with this many 64-bit ids takes roughly 250 MB.
MAX_BROADCAST_IDS = 8_000_000


def text_of(docs: DataFrame) -> Column:
    """Cast the ``text`` column to string, which also handles an untyped all-null column."""
    return docs["text"].cast("string")


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``id`` and ``text`` for documents with a non-null id."""
    return docs.select(
        col("doc_id").cast("long").alias("id"), text_of(docs).alias("text")
    ).where("id IS NOT NULL")


def select_versioned_texts(docs: DataFrame) -> DataFrame:
    """Like :func:`select_texts_with_id`, but add a ``version`` hash to distinguish texts with the same id."""
    return select_texts_with_id(docs).withColumn("version", xxhash64("text"))


def version_key(docs: DataFrame) -> dict[str, Column]:
    """Return the :func:`left_join_as_struct` join key for results derived from :func:`select_versioned_texts`."""
    return {"id": docs["doc_id"].cast("long"), "version": xxhash64(text_of(docs))}


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def left_join_as_struct(
    rows: DataFrame, lookup: DataFrame, key: Mapping[str, Column]
) -> tuple[DataFrame, str]:
    """Left-join ``lookup`` as a struct column to avoid name collisions. Return the result and that column's name.

    ``key`` maps each join key column in ``lookup`` to the corresponding expression on ``rows``.
    """
    struct_col = unique_column_name(rows, "found")
    join_conditions = [expr == col(struct_col)[name] for name, expr in key.items()]
    return (
        rows.join(
            lookup.select(struct("*").alias(struct_col)), join_conditions, "left"
        ),
        struct_col,
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a table of ids and one or two numeric columns is small enough to broadcast. Triggers a count."""
    return df.count() <= MAX_BROADCAST_IDS


def prefilter_by_ids(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Filter ``texts`` to the ids in ``wanted`` to reduce the shuffle in a downstream join on ``id``.

    If there are too many ids to broadcast, return ``texts`` unchanged and leave the filtering to that join.
    """
    ids = wanted.select("id").distinct()
    return (
        texts.join(broadcast(ids), "id", "left_semi") if fits_broadcast(ids) else texts
    )
