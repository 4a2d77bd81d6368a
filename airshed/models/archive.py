"""Model archive that stores each training run by timestamp, along with a copy of its best model."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from airshed.models.saved import Model, load_model
from airshed.sources.storage import Folder

BEST_MODEL_FOLDER = "best"


@dataclass(frozen=True)
class SavedRun:
    """The artifacts of a training run: a folder per model, ``best``, the feature list and an optional scaler."""

    folder: Folder

    def save_features(self, features: Sequence[str]) -> None:
        """Save the ordered list of feature names."""
        self.folder.write_json("features.json", list(features))

    def features(self) -> list[str]:
        """Load the feature names written by :meth:`save_features`."""
        return self.folder.read_json("features.json")

    def finish(self, best_model_name: str | None = None) -> None:
        """Copy the best model, if any, and mark the run as complete so that readers can see it."""
        if best_model_name:
            (self.folder / best_model_name).copy_to(self.folder / BEST_MODEL_FOLDER)
        self.folder.mark()

    def best_model(self) -> Model:
        """Load the model from the ``best`` folder."""
        return load_model(self.folder / BEST_MODEL_FOLDER)


@dataclass(frozen=True)
class ModelArchive:
    """The training runs stored under ``folder``."""

    folder: Folder

    def new_run(self, trained_at: datetime) -> SavedRun:
        """Return a run in an unused folder. Reruns get a new attempt folder, preserving earlier attempts."""
        return SavedRun(
            (self.folder / f"trained={trained_at:%Y%m%d%H%M%S}").next("attempt")
        )

    def latest_run(self) -> SavedRun:
        """Return the completed run with the latest training timestamp."""
        for run_folder in reversed(self.folder.numbered("trained")):
            if attempts := run_folder.finished("attempt"):
                return SavedRun(attempts[-1])
        raise FileNotFoundError(f"There is no saved model below {self.folder.path}.")
