"""Adapters between MLlib estimators and the sample schema in :mod:`airshed.models.samples`."""

from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame

from airshed.functions.values import literal
from airshed.models.learners import BINS, Forest, Learner
from airshed.operators.frames import with_columns
from airshed.sources.storage import Folder

_COLUMN_PARAMS = {
    "featuresCol": "features",
    "labelCol": "actual",
    "predictionCol": "predicted",
}
# Histogram memory limit per task and pass. Kept low because many fits run concurrently.
HISTOGRAM_MEGABYTES = 64
# Beyond this depth, sending the trees to the tasks on every pass costs more than caching each row's node ID.
MAX_SERIALISED_DEPTH = 15
# Each boosting task receives all trees built since the last checkpoint. Target limit on their total leaf count.
MAX_SERIALISED_LEAVES = 2**13
# A checkpoint writes a prediction for every row, so checkpointing every round costs more than it saves.
MIN_ROUNDS_PER_CHECKPOINT = 2
MAX_ROUNDS_PER_CHECKPOINT = 10
# Heap used by a fit for each tree node, and for the histograms of each node in the widest tree level.
BYTES_PER_NODE = 350
BYTES_PER_HISTOGRAM = 2**16
BYTES_PER_FIT = 64 * 2**20


def build_tree_estimator(learner: Learner, n_rows: int) -> Estimator:
    """Build an MLlib estimator from the learner's hyperparameters, for a training set of ``n_rows`` rows."""
    histogram_params = {"maxBins": BINS, "maxMemoryInMB": HISTOGRAM_MEGABYTES}
    common_params = {
        **_COLUMN_PARAMS,
        **histogram_params,
        "maxDepth": learner.max_depth,
        "seed": learner.seed,
    }
    if isinstance(learner, Forest):
        return RandomForestRegressor(
            numTrees=learner.n_trees,
            minInstancesPerNode=learner.min_leaf_rows,
            featureSubsetStrategy=learner.features_per_split,
            cacheNodeIds=learner.max_depth > MAX_SERIALISED_DEPTH,
            **common_params,
        )
    max_serialised_trees = MAX_SERIALISED_LEAVES // min(2**learner.max_depth, n_rows)
    return GBTRegressor(
        maxIter=learner.n_rounds,
        stepSize=learner.learning_rate,
        subsamplingRate=learner.row_share,
        featureSubsetStrategy=str(float(learner.feature_share)),
        minInfoGain=learner.min_split_gain / n_rows,
        checkpointInterval=min(
            max(max_serialised_trees, MIN_ROUNDS_PER_CHECKPOINT),
            MAX_ROUNDS_PER_CHECKPOINT,
        ),
        **common_params,
    )


def estimate_heap_bytes(learner: Learner, n_rows: int) -> int:
    """Estimate the driver heap, in bytes, needed to train on ``n_rows`` rows, assuming fully grown trees.

    In local mode, tasks also run in the driver JVM and hold histograms on both sides of a shuffle.
    """
    n_trees, trees_per_pass = (
        (learner.n_trees, learner.n_trees)
        if isinstance(learner, Forest)
        else (learner.n_rounds, 1)
    )
    n_leaves = min(2**learner.max_depth, n_rows)
    histogram_bytes = min(
        trees_per_pass * n_leaves // 2 * BYTES_PER_HISTOGRAM,
        HISTOGRAM_MEGABYTES * 2**20,
    )
    return BYTES_PER_FIT + 2 * histogram_bytes + n_trees * 2 * n_leaves * BYTES_PER_NODE


def _vectorise_features(samples: DataFrame) -> DataFrame:
    return samples.withColumn("features", array_to_vector("features"))


@dataclass(frozen=True)
class MllibModel:
    """A named, fitted MLlib regressor."""

    name: str
    fitted: PipelineModel

    @classmethod
    def fit(cls, name: str, estimator: Estimator, samples: DataFrame) -> "MllibModel":
        """Fit ``estimator`` to the samples for a single label."""
        return cls(
            name,
            Pipeline(stages=[estimator]).fit(
                _vectorise_features(samples.select("features", "actual"))
            ),
        )

    @classmethod
    def load(cls, folder: Folder) -> "MllibModel":
        """Load a model written by :meth:`save`."""
        return cls(
            folder.read_json("model.json")["name"],
            PipelineModel.load((folder / "fitted").path),
        )

    def save(self, folder: Folder) -> None:
        """Save the model to a new folder."""
        self.fitted.save((folder / "fitted").path)
        folder.write_json("model.json", {"kind": "mllib", "name": self.name})

    def predict(self, samples: DataFrame) -> DataFrame:
        """Score a batch or a stream of samples."""
        predictions = self.fitted.transform(_vectorise_features(samples)).drop(
            "features"
        )
        return with_columns(predictions, {"model_name": literal(self.name)})
