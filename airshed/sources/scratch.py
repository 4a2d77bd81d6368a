"""Intermediate tables in the cluster's shared checkpoint folder.

Staging a table truncates lineage, and the data survives executor loss. Storing it as Parquet also enables
column pruning in later reads and gives the planner accurate size statistics.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from airshed.sources.storage import Folder

_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def _checkpoint_folder(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="airshed-"))
        checkpoint_dir = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        # MLlib boosting checkpoints here to truncate lineage. SparkContext does not pick up config set after startup.
        sc.setCheckpointDir(checkpoint_dir)
    return Folder(spark, checkpoint_dir)


def scratch_folder(spark: SparkSession) -> Folder:
    """Return a unique scratch path on shared storage."""
    return (_scope.get() or _checkpoint_folder(spark)) / f"airshed-{uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a scratch Parquet table and return a DataFrame that reads it."""
    spark = rows.sparkSession
    path = scratch_folder(spark).path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables under a new folder and delete that folder on exit."""
    folder = scratch_folder(spark)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        file_system, path = folder.locate()
        file_system.delete(path, True)
