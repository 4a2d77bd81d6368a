"""Helpers for running NumPy code in Spark tasks on size-bounded chunks of rows.

A transform takes an Arrow record batch and produces ``{column name: values}``. Omitted columns are filled with nulls.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed.llm.arrays import run_offsets, slices_by_weight
from airshed.llm.joins import unique_column_name

Columns = Mapping[str, Any]
BatchTransform = Callable[[pa.RecordBatch], Iterable[Columns]]

# Small enough that the arrays derived from a chunk of text fit in a core's CPU cache.
CHUNK_BYTES = 2**20
BATCH_BYTES = 4 * 2**20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class _PickleByValue:
    """Wrapper that unpickles as the wrapped value, using cloudpickle so its class need not be importable on workers."""

    def __init__(self, value: Any) -> None:
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker loads it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class BoundedCache(dict):
    """Memoises ``compute(key)`` as ``cache[key]``. Only short keys are cached; a miss at ``limit`` entries evicts all."""

    LONGEST_KEY = 64

    def __init__(self, compute: Callable[[Any], Any], limit: int) -> None:
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key: str | bytes) -> Any:
        if len(self) >= self.limit:
            self.clear()
        value = self.compute(key)
        if len(key) <= self.LONGEST_KEY:
            self[key] = value
        return value


def raw_texts(chunk: pa.RecordBatch) -> list[bytes]:
    """Return each row's ``text`` as bytes, replacing nulls with empty bytes."""
    return chunk["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()


def numpy_columns(chunk: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named non-nested columns to NumPy arrays."""
    return [chunk[name].to_numpy(zero_copy_only=False) for name in names]


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches, split at row boundaries into about ``CHUNK_BYTES`` of ``text`` if that column exists."""
    for batch in filter(len, batches):
        if "text" in batch.schema.names:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            yield from (
                batch[row_slice] for row_slice in slices_by_weight(sizes, CHUNK_BYTES)
            )
        else:
            yield batch


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_group_start = int(run_offsets(*numpy_columns(rows, *keys))[-2])
        if last_group_start:
            yield rows[:last_group_start]
        pending = [rows[last_group_start:]]
    yield from pending


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at ``BATCH_BYTES``, unless the session already sets a limit.

    The JVM and the Python worker each hold several off-heap copies of a batch and retain that memory afterwards.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    null_columns = {
        field.name: pa.nulls(n_rows, field.type)
        for field in arrow_schema
        if field.name not in columns
    }
    return pa.RecordBatch.from_pydict({**columns, **null_columns}, arrow_schema)


def map_partitions(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each partition's iterator of record batches."""
    _limit_arrow_batch_size(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in work(batches))

    return rows.mapInArrow(process_partition, spark_schema)


def map_chunks(rows: DataFrame, work: BatchTransform, schema: str) -> DataFrame:
    """Apply ``work`` to each chunk produced by :func:`text_chunks`."""
    return map_partitions(
        rows,
        lambda batches: chain.from_iterable(map(work, text_chunks(batches))),
        schema,
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: BatchTransform,
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Repartition by ``keys`` and apply ``work`` to batches of complete groups, each group sorted by ``order``.

    Each group is held in memory, so the caller must bound the group size.
    """
    partitioned_df = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    return map_partitions(
        partitioned_df,
        lambda batches: chain.from_iterable(
            map(work, _rebatch_by_group(batches, keys))
        ),
        schema,
    )


def add_columns(
    rows: DataFrame,
    inputs: Mapping[str, Column],
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Add the columns that ``work`` computes from ``inputs``, one value per row. Only ``inputs`` are sent to Python."""
    _limit_arrow_batch_size(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in text_chunks(map(pa.RecordBatch.from_struct_array, batches)):
            yield _to_record_batch(work(chunk), arrow_schema).to_struct_array()

    # The UDF is deterministic, but marking it nondeterministic stops the optimiser re-evaluating it for a later filter.
    compute_udf = arrow_udf(compute_columns, spark_schema).asNondeterministic()
    result_col = unique_column_name(rows, "result")
    result_df = rows.withColumn(
        result_col,
        compute_udf(struct(*(value.alias(name) for name, value in inputs.items()))),
    )
    return result_df.withColumns(
        {name: col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)
