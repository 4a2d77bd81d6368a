"""Storage layout for a deployment's tables, reports and models."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from airshed.models.archive import ModelArchive
from airshed.schemas import STATION_KEY
from airshed.sources.documents import DocumentArchive
from airshed.sources.feature_store import DEFAULT_TABLE, FeatureStore
from airshed.sources.keyed_table import KeyedTable
from airshed.sources.registry import ModelRegistry
from airshed.sources.scratch import scratch_folder
from airshed.sources.storage import Folder


@dataclass(frozen=True)
class Workspace:
    """A shared root folder, with the name and version of the feature table that jobs use."""

    root: Folder
    table_name: str = DEFAULT_TABLE
    table_version: int = 1

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Return an empty workspace in the cluster's checkpoint folder, for runs with temporary output."""
        return cls(scratch_folder(spark))

    @property
    def spark(self) -> SparkSession:
        """The SparkSession used to access the workspace."""
        return self.root.spark

    @property
    def store(self) -> FeatureStore:
        """The feature store containing all feature tables."""
        return FeatureStore(self.root / "features")

    @property
    def features(self) -> KeyedTable:
        """The feature table, which is created on first use."""
        return self.store.get_or_create(self.table_name, self.table_version)

    @property
    def cleaned(self) -> KeyedTable:
        """The cleaned feature table. An upsert replaces all rows for a station."""
        return KeyedTable(
            self.root / "cleaned" / self.table_name / f"v{self.table_version}",
            STATION_KEY,
        )

    @property
    def quarantine(self) -> Folder:
        """The quarantine folder for input that could not be ingested."""
        return self.root / "quarantine"

    @property
    def rejected_payloads(self) -> KeyedTable:
        """Invalid feed responses, deduplicated by ``payload_id``."""
        return KeyedTable(self.quarantine / "payloads", ["payload_id"])

    @property
    def reports(self) -> Folder:
        """The reports folder, organized by job and run."""
        return self.root / "reports"

    @property
    def models(self) -> ModelArchive:
        """The forecast models produced by the training job."""
        return ModelArchive(self.root / "models" / "forecast")

    @property
    def sensor_models(self) -> ModelArchive:
        """The models that predict the next AQI from a single reading's sensor values."""
        return ModelArchive(self.root / "models" / "sensors")

    @property
    def station_models(self) -> ModelArchive:
        """The models trained per station."""
        return ModelArchive(self.root / "models" / "stations")

    @property
    def sequence_models(self) -> ModelArchive:
        """The models trained on sequences of raw sensor values."""
        return ModelArchive(self.root / "models" / "sequences")

    @property
    def documents(self) -> DocumentArchive:
        """The published results."""
        return DocumentArchive(self.root / "results")

    @property
    def registry(self) -> ModelRegistry:
        """The registered model versions."""
        return ModelRegistry(self.root / "registry")

    @property
    def live(self) -> Folder:
        """The folder of tables maintained by streaming jobs."""
        return self.root / "live"
