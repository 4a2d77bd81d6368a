"""DataFrame helpers shared by the operators. Columns are specified as ``{name: SQL expression}``."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType, StructType

from airshed.functions.values import Literal, finite_or_null, literal
from airshed.schemas import COORDINATES, MEASURES, READING_KEY

ColumnExprs = Mapping[str, str]

NEWEST_FIRST = "datetime DESC, reading_id DESC"

_cached_frames: list[DataFrame] = []
_cache_lock = Lock()


def with_columns(rows: DataFrame, exprs: ColumnExprs) -> DataFrame:
    """Add or replace columns in a single projection."""
    if not exprs:
        return rows
    return rows.withColumns({name: expr(sql) for name, sql in exprs.items()})


def aggregate(rows: DataFrame, keys: Sequence[str], exprs: ColumnExprs) -> DataFrame:
    """Group by ``keys`` and compute the given aggregate expressions."""
    return rows.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in exprs.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def to_schema_ddl(rows: DataFrame) -> str:
    """Return the schema as a DDL string with every column nullable."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in rows.dtypes)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Literal]], schema: str
) -> DataFrame:
    """Create a small or empty DataFrame from literals. Unlike ``createDataFrame``, this starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    values = ", ".join(
        f"({', '.join(map(literal, row))})"
        for row in rows or [[None] * len(struct_type)]
    )
    return (
        spark.sql(f"VALUES {values} AS literals({', '.join(struct_type.names)})")
        .limit(len(rows))
        .to(struct_type)
    )


def get_available_columns(names: Sequence[str], columns: Sequence[str]) -> list[str]:
    """Return the ``names`` present in ``columns``, since a network may not have every sensor."""
    return [name for name in names if name in columns]


def filter_computable_exprs(
    exprs: ColumnExprs, columns: Sequence[str]
) -> dict[str, str]:
    """Return the expressions whose referenced measures are all present in ``columns``."""
    missing_measures = set(MEASURES) - set(columns)
    return {
        name: sql
        for name, sql in exprs.items()
        if missing_measures.isdisjoint(re.findall(r"\w+", sql))
    }


def numeric_columns(rows: DataFrame) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in the measure and coordinate columns."""
    return with_columns(
        rows,
        {
            name: finite_or_null(name)
            for name in get_available_columns(COORDINATES + MEASURES, rows.columns)
        },
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by ``READING_KEY``.

    Partial aggregation drops duplicates before the shuffle, and column pruning still applies.
    """
    return readings.dropDuplicates(list(READING_KEY))


def unpivot_measures(
    rows: DataFrame, id_columns: Sequence[str], value_exprs: ColumnExprs
) -> DataFrame:
    """Unpivot to ``id_columns``, ``measure`` and ``value``, with one row per input row and value expression."""
    return with_columns(rows, value_exprs).unpivot(
        list(id_columns), list(value_exprs), "measure", "value"
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with their one-based row number in ``place``.

    Spark applies the limit within each input partition before the shuffle, so a skewed key shuffles at
    most ``n`` rows per partition.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return with_columns(rows, {"place": row_number_expr}).where(f"place <= {n}")


def first_row_per_key(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row per key according to ``order_by``."""
    return top_n_per_key(rows, keys, order_by, 1).drop("place")


def get_num_partitions(rows: DataFrame, per_core: int) -> int:
    """Return the configured shuffle partition count or ``per_core`` partitions per core, whichever is larger."""
    spark = rows.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        per_core * spark.sparkContext.defaultParallelism,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed.

    Semantically equal DataFrames share one Spark cache entry, so it is only unpersisted when the last
    block using it exits.
    """
    with _cache_lock:
        rows.persist()
        _cached_frames.append(rows)
    try:
        yield rows
    finally:
        with _cache_lock:
            _cached_frames.remove(rows)
            if not any(map(rows.sameSemantics, _cached_frames)):
                rows.unpersist()
