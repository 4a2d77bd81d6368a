"""Named, versioned feature tables with one row per station and timestamp."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from airshed.schemas import (
    COORDINATES,
    FEATURE_TABLE_SCHEMA,
    MEASURES,
    READING_KEY,
    STATION_TIME_KEY,
)
from airshed.sources.keyed_table import KeyedTable
from airshed.sources.storage import Folder

log = logging.getLogger(__name__)

DEFAULT_TABLE = "aqi_features"


@dataclass(frozen=True)
class FeatureStore:
    """Feature tables stored at ``<folder>/<name>/v<version>``, partitioned by year and month."""

    folder: Folder

    def _table(self, name: str, version: int) -> KeyedTable:
        return KeyedTable(
            self.folder / name / f"v{version}",
            STATION_TIME_KEY,
            partition_by=("year", "month"),
        )

    def get_or_create(self, name: str = DEFAULT_TABLE, version: int = 1) -> KeyedTable:
        """Return the given table version, creating an empty table if it does not exist."""
        return self._table(name, version).create_if_absent(FEATURE_TABLE_SCHEMA)

    def read(self, name: str = DEFAULT_TABLE, version: int = 1) -> DataFrame | None:
        """Read the given table version, or return None if it does not exist."""
        table = self._table(name, version)
        if not table.exists():
            log.info("The feature table %s has no version %d.", name, version)
            return None
        return table.read()


def as_readings(features_df: DataFrame, with_derived: bool = False) -> DataFrame:
    """Convert feature table rows to the readings schema used by cleaning, profiling and training.

    Set ``with_derived`` to also keep the flags and derived columns, for profiling or as extra model features.
    """
    readings_df = features_df.withColumnRenamed("source_id", "reading_id").drop(
        "origin"
    )
    return (
        readings_df
        if with_derived
        else readings_df.selectExpr(
            *READING_KEY, "station_name", *COORDINATES, *MEASURES
        )
    )
