"""Partitioning of stream history by station, so that a micro-batch reads only the affected partitions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from airshed.functions.values import is_in
from airshed.operators.frames import aggregate, with_columns
from airshed.schemas import STATION_KEY
from airshed.sources.keyed_table import KeyedTable

# The partition layout of existing tables depends on this value.
STATION_BUCKETS = 16
# Maximum number of station IDs listed in the scan filter, which enables row group skipping within buckets.
MAX_NAMED_STATIONS = 1000

BUCKET_PARTITIONING = ("station_bucket",)
BUCKET_MONTH_PARTITIONING = ("station_bucket", "month_no")
PARTITION_COLUMNS = {
    "station_bucket": f"int(pmod(xxhash64(station_id), {STATION_BUCKETS}))",
    "month_no": "year(datetime) * 100 + month(datetime)",
}


def upsert_partitioned(table: KeyedTable, df: DataFrame) -> DataFrame:
    """Add the table's partition columns to timestamped rows and upsert them, rebalancing to avoid small files."""
    partitioned_df = with_columns(
        df, {name: PARTITION_COLUMNS[name] for name in table.partition_by}
    )
    return table.upsert(partitioned_df.hint("rebalance", *BUCKET_PARTITIONING))


@dataclass(frozen=True)
class Footprint:
    """Partition filters for a batch's stations: ``stations`` for full history, ``months`` from the batch's first month on."""

    stations: str
    months: str

    @classmethod
    def of(cls, batch_df: DataFrame) -> "Footprint":
        """Eagerly compute the filters for a batch. They match every station in the batch and may also match others."""
        min_months = aggregate(
            with_columns(batch_df, PARTITION_COLUMNS),
            BUCKET_PARTITIONING,
            {"month_no": "min(month_no)"},
        ).collect()
        station_ids = [
            row.station_id
            for row in batch_df.select(*STATION_KEY)
            .distinct()
            .take(MAX_NAMED_STATIONS + 1)
        ]
        station_filter = (
            is_in("station_id", station_ids)
            if len(station_ids) <= MAX_NAMED_STATIONS
            else "true"
        )
        month_filter = " OR ".join(
            f"station_bucket = {bucket} AND month_no >= {month}"
            for bucket, month in min_months
        )
        bucket_filter = is_in("station_bucket", (bucket for bucket, _ in min_months))
        return cls(
            f"{bucket_filter} AND {station_filter}",
            f"({month_filter or 'false'}) AND {station_filter}",
        )
