"""Cold-start model for deployments that have no training data yet."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame

from airshed.functions.values import literal
from airshed.operators.frames import with_columns
from airshed.sources.storage import Folder

BREAKPOINT_MODEL_NAME = "Pm25Breakpoints"
# The 2012 US EPA breakpoints for PM2.5, as (concentration in micrograms per cubic metre, AQI) pairs.
PM25_INDEX = (
    (0.0, 0),
    (12.0, 50),
    (35.4, 100),
    (55.4, 150),
    (150.4, 200),
    (250.4, 300),
    (350.4, 400),
    (500.4, 500),
)


@dataclass(frozen=True)
class BreakpointModel:
    """Persistence baseline that predicts the next AQI as the AQI of the current PM2.5, its only feature."""

    @classmethod
    def load(cls, folder: Folder) -> "BreakpointModel":
        """Return a new instance. The model has no parameters to load."""
        return cls()

    def save(self, folder: Folder) -> None:
        """Write the model type to a new folder."""
        folder.write_json("model.json", {"kind": "breakpoints"})

    def predict(self, samples: DataFrame) -> DataFrame:
        """Score a batch or stream by linear interpolation between breakpoints, clamped to the AQI range."""
        segment_terms = (
            f"{end_aqi - start_aqi} * least(greatest((double(features[0]) - {start}) / ({end} - {start}), 0), 1)"
            for (start, start_aqi), (end, end_aqi) in pairwise(PM25_INDEX)
        )
        output_columns = {
            "predicted": " + ".join(segment_terms),
            "model_name": literal(BREAKPOINT_MODEL_NAME),
        }
        return with_columns(samples, output_columns).drop("features")
