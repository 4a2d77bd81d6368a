"""Saved model types and a loader that dispatches on the stored type."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from airshed.functions.values import Literal, literal
from airshed.models.breakpoints import BreakpointModel
from airshed.models.descent import LinearModel
from airshed.models.fits import (
    HEAP_PER_MODEL,
    EnsembleMember,
    blend_predictions,
    choose_partition_count,
)
from airshed.models.mllib import MllibModel
from airshed.sources.storage import Folder


@dataclass(frozen=True)
class ModelPart:
    """A sub-model saved in ``subfolder``, with its target label and its ensemble weight for that label.

    ``heap`` is the number of bytes reserved on the driver while the model is loaded.
    """

    subfolder: str
    label_name: str
    weight: float = 1.0
    heap: int = HEAP_PER_MODEL


@dataclass(frozen=True)
class CompositeModel:
    """A named ensemble of one or more saved models per label, with their hyperparameters in ``settings``."""

    folder: Folder
    name: str
    parts: Sequence[ModelPart]
    settings: Mapping[str, Literal] = field(default_factory=dict)

    @classmethod
    def load(cls, folder: Folder) -> "CompositeModel":
        """Load the manifest. Each part is loaded lazily and kept in memory only during prediction."""
        manifest = folder.read_json("model.json")
        return cls(
            folder,
            manifest["name"],
            [ModelPart(**part) for part in manifest["parts"]],
            manifest["settings"],
        )

    def save(self) -> None:
        """Write the manifest. Call this after the parts have been saved."""
        manifest = {
            "name": self.name,
            "parts": list(map(asdict, self.parts)),
            "settings": self.settings,
        }
        self.folder.write_json("model.json", {"kind": "composite", **manifest})

    def predict(self, samples: DataFrame) -> DataFrame:
        """Eagerly score the samples for the labels this model was trained on."""
        samples = samples.coalesce(choose_partition_count(samples.count()))

        def predict_part(part: ModelPart) -> DataFrame:
            label_samples = samples.where(f"label_name = {literal(part.label_name)}")
            return load_model(self.folder / part.subfolder).predict(label_samples)

        members = [
            EnsembleMember(partial(predict_part, part), part.weight, part.heap)
            for part in self.parts
        ]
        return blend_predictions(samples, members)


Model = CompositeModel | MllibModel | LinearModel | BreakpointModel

_MODEL_CLASSES = {
    "composite": CompositeModel,
    "mllib": MllibModel,
    "linear": LinearModel,
    "breakpoints": BreakpointModel,
}


def load_model(folder: Folder) -> Model:
    """Load the model in ``folder``, using the type recorded in its ``model.json``."""
    return _MODEL_CLASSES[folder.read_json("model.json")["kind"]].load(folder)
