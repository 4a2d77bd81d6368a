"""Library-specific Spark settings that control how work is partitioned across tasks."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden in the Spark session configuration."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if it is unset."""
        return int(spark.conf.get(self.name, str(self.default)))


MAX_SERIES_ROWS = Setting("spark.airshed.series.maxRows", 500_000)
MAX_STATION_SAMPLES = Setting("spark.airshed.stationForests.maxRows", 100_000)
