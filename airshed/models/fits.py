"""Concurrent fitting and scoring of MLlib models, bounded by the driver's heap size."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from threading import Condition

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.values import literal
from airshed.operators.frames import aggregate, with_columns
from airshed.session import run_concurrently
from airshed.sources.scratch import scratch_folder

MAX_CONCURRENT_MODELS = 8
# Enough tasks to saturate a core. More fits would only add executor memory pressure, as each holds a copy of the rows.
TASKS_PER_CORE = 2
# Fraction of the driver heap available to models. The rest is left for Spark.
MODEL_HEAP_FRACTION = 0.7
# Default heap reservation, in bytes, for a model of unknown size.
HEAP_PER_MODEL = 600 * 2**20
# Each training task sends a histogram per node, and each prediction task deserialises the whole model,
# so the overhead of small partitions outweighs the extra parallelism.
ROWS_PER_PARTITION = 100_000


def choose_partition_count(n_rows: int) -> int:
    """Return the number of partitions to use for ``n_rows`` samples."""
    return max(1, math.ceil(n_rows / ROWS_PER_PARTITION))


def max_concurrent_fits(n_cores: int, tasks_per_fit: int) -> int:
    """Return the number of fits to run concurrently on ``n_cores`` cores."""
    return min(
        MAX_CONCURRENT_MODELS, math.ceil(TASKS_PER_CORE * n_cores / tasks_per_fit)
    )


@dataclass(frozen=True)
class EnsembleMember:
    """A callable that fits or loads a model and returns predictions, with its ensemble weight and heap requirement."""

    predict: Callable[[], DataFrame]
    weight: float
    heap: int = HEAP_PER_MODEL


class HeapReservations:
    """Tracks the driver heap reserved by active models."""

    def __init__(self) -> None:
        self._reserved: list[int] = []
        self._changed = Condition()

    @contextmanager
    def reserve(self, size: int, capacity: int) -> Iterator[None]:
        """Block until ``size`` bytes can be reserved within ``capacity``. A model that exceeds it runs alone."""

        def can_reserve() -> bool:
            within_limits = (
                len(self._reserved) < MAX_CONCURRENT_MODELS
                and sum(self._reserved) + size <= capacity
            )
            return within_limits or not self._reserved

        with self._changed:
            self._changed.wait_for(can_reserve)
            self._reserved.append(size)
        try:
            yield
        finally:
            with self._changed:
                self._reserved.remove(size)
                self._changed.notify_all()


# Shared by all callers, since they use the same driver JVM.
_heap_reservations = HeapReservations()


def _model_heap_budget(spark: SparkSession) -> int:
    return int(
        MODEL_HEAP_FRACTION
        * getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    )


def blend_predictions(
    samples: DataFrame,
    members: Sequence[EnsembleMember],
    max_concurrency: int = MAX_CONCURRENT_MODELS,
) -> DataFrame:
    """Return the weighted sum of the members' predictions per sample and ``model_name``.

    Each member may score a subset of ``samples``. Its predictions are written immediately so that its model can be
    released from memory.
    """
    spark = samples.sparkSession
    folder = scratch_folder(spark)
    capacity = _model_heap_budget(spark)

    def write_predictions(index: int, member: EnsembleMember) -> str:
        path = (folder / f"part_{index}").path
        with _heap_reservations.reserve(member.heap, capacity):
            with_columns(
                member.predict(), {"predicted": f"predicted * {literal(member.weight)}"}
            ).write.parquet(path)
        return path

    paths = run_concurrently(
        spark,
        (partial(write_predictions, *entry) for entry in enumerate(members)),
        max_concurrency,
    )
    template_df = with_columns(
        samples.drop("features"),
        {"model_name": "string(NULL)", "predicted": "double(NULL)"},
    )
    predictions = spark.read.schema(template_df.schema).parquet(*paths)
    if all(member.weight == 1 for member in members):
        return predictions
    return aggregate(
        predictions,
        template_df.drop("predicted").columns,
        {"predicted": "sum(predicted)"},
    )
