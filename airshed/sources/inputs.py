"""Readers that load the input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from airshed.schemas import INPUT_SCHEMAS

# The JSON in these tables compresses so well that a single input split takes many seconds to parse.
_PARSED_TABLES = ("feed_payloads",)


def read_input(
    spark: SparkSession, table: str, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the files at ``path`` using the declared schema for ``table``."""
    df = spark.read.schema(INPUT_SCHEMAS[table]).format(file_format).load(path)
    return ensure_min_parallelism(df) if table in _PARSED_TABLES else df


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive per-row work if the partition count is below half the default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() < parallelism // 2
        else df
    )


def table_path(data_dir: str, table: str) -> str:
    """Return the Parquet path of ``table`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from ``<data_dir>/<table>.parquet``."""
    return read_input(spark, table, table_path(data_dir, table))
