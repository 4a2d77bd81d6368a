"""A linear sequence model trained by gradient descent with early stopping.

Each epoch is one full-batch gradient step, so the result does not depend on partitioning. Only weight and gradient
vectors are sent over the network; the sequences stay cached on the executors.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airshed.functions.values import array_literal, literal
from airshed.operators.datasets import train_split_size
from airshed.operators.frames import cached, with_columns
from airshed.sources.storage import Folder

DESCENT_MODEL_NAME = "SequenceDescent"
MOMENTUM = 0.8
# Above this many partitions, partial sums are pre-aggregated on the executors before being collected.
MAX_COLLECTED_SUMS = 64
_BLOCK_SCHEMA = "steps BINARY, starts BINARY, label BINARY, fits BINARY, n_rows BIGINT, n_fit BIGINT, total DOUBLE, width BIGINT"


@dataclass(frozen=True)
class LearningRateSchedule:
    """Halves the learning rate after ``slow_after`` epochs without improvement and stops after ``stop_after``.

    The step size is the learning rate divided by the number of inputs, which keeps training stable for any number of
    standardised features.
    """

    learning_rate: float = 1.0
    max_epochs: int = 50
    slow_after: int = 5
    stop_after: int = 10


DEFAULT_SCHEDULE = LearningRateSchedule()


@dataclass(frozen=True)
class EpochMetrics:
    """An epoch's learning rate and the resulting training and validation MSE."""

    epoch: int
    learning_rate: float
    fit_mse: float
    valid_mse: float
    is_best: bool = False


# Maps (optimiser state, learning rate) to that state's training and validation MSE and the state one epoch later.
TrainingPass = Callable[[np.ndarray, float], tuple[float, float, np.ndarray]]


def run_epochs(
    run_pass: TrainingPass, initial_state: np.ndarray, schedule: LearningRateSchedule
) -> tuple[np.ndarray, list[EpochMetrics]]:
    """Run the training loop and return the best epoch's state and the metrics history.

    Each pass evaluates one epoch and trains the next, so a pass is only repeated when the learning rate changes.
    """
    learning_rate = schedule.learning_rate
    history = []
    best_index = 0
    *_, state = run_pass(initial_state, learning_rate)
    best_state = state
    while len(history) < schedule.max_epochs:
        fit_mse, valid_mse, next_state = run_pass(state, learning_rate)
        if not history or valid_mse < history[best_index].valid_mse:
            best_index, best_state = len(history), state
        epochs_since_best = len(history) - best_index
        history.append(
            EpochMetrics(len(history) + 1, learning_rate, fit_mse, valid_mse)
        )
        if epochs_since_best == schedule.stop_after:
            break
        if epochs_since_best == schedule.slow_after:
            learning_rate /= 2
            *_, next_state = run_pass(state, learning_rate)
        state = next_state
    history[best_index] = replace(history[best_index], is_best=True)
    return best_state, history


def _pack_blocks(samples: DataFrame, seq_len: int) -> DataFrame:
    """Pack samples into binary blocks with summary statistics, to avoid converting each value in every epoch.

    A block stores time steps in ``steps`` and sequence offsets in ``starts``. A sequence that is the previous one
    shifted by a step adds only its last step, so rows are stored once instead of ``seq_len`` times.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sequences = (
                batch["features"].flatten().to_numpy().reshape(len(batch), seq_len, -1)
            )
            labels = batch["actual"].to_numpy()
            fit_mask = batch["fits"].to_numpy().astype(bool)
            is_new = np.ones((len(batch), seq_len), bool)
            is_new[1:, :-1] = (sequences[1:, :-1] != sequences[:-1, 1:]).any(
                axis=(1, 2)
            )[:, np.newaxis]
            starts = (is_new.sum(axis=1).cumsum() - seq_len).astype(np.int32)
            arrays = {
                "steps": sequences[is_new],
                "starts": starts,
                "label": labels,
                "fits": fit_mask,
            }
            stats = {
                "n_rows": len(batch),
                "n_fit": fit_mask.sum(),
                "total": labels[fit_mask].sum(),
                "width": sequences[0].size,
            }
            block = {name: values.tobytes() for name, values in arrays.items()} | stats
            yield pa.record_batch({name: [value] for name, value in block.items()})

    return samples.mapInArrow(pack_batches, _BLOCK_SCHEMA)


def _sum_losses_and_gradient(
    blocks: DataFrame, n_partitions: int, seq_len: int, weights: np.ndarray
) -> np.ndarray:
    """Return the training and validation sums of squared errors, followed by the gradient of the training sum."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 + len(weights))
        weights_by_step = weights[:-1].reshape(seq_len, -1)
        for block in (block for batch in batches for block in batch.to_pylist()):
            labels = np.frombuffer(block["label"])
            fit_mask = np.frombuffer(block["fits"], bool)
            steps = (
                np.frombuffer(block["steps"], np.float32)
                .reshape(-1, weights_by_step.shape[1])
                .astype(float)
            )
            starts, n_windows = (
                np.frombuffer(block["starts"], np.int32),
                len(steps) - seq_len + 1,
            )
            terms = weights_by_step @ steps.T
            error = (
                sum(terms[k, k : k + n_windows] for k in range(seq_len))[starts]
                + weights[-1]
                - labels
            )
            output_grad = np.bincount(starts, 2 * error * fit_mask)
            terms[:] = 0
            for k in range(seq_len):
                terms[k, k : k + n_windows] = output_grad
            gradient = (terms @ steps).ravel()
            sums += np.hstack(
                [
                    (error[fit_mask] ** 2).sum(),
                    (error[~fit_mask] ** 2).sum(),
                    gradient,
                    output_grad.sum(),
                ]
            )
        yield pa.record_batch({"sums": [sums.tobytes()]})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vectors = (
            np.frombuffer(sums)
            for batch in batches
            for sums in batch["sums"].to_pylist()
        )
        yield pa.record_batch(
            {"sums": [sum(vectors, np.zeros(2 + len(weights))).tobytes()]}
        )

    partial_sums = blocks.mapInArrow(compute_partial_sums, "sums BINARY")
    if n_partitions > MAX_COLLECTED_SUMS:
        partial_sums = partial_sums.repartition(MAX_COLLECTED_SUMS).mapInArrow(
            merge_partial_sums, "sums BINARY"
        )
    return sum(np.frombuffer(row.sums) for row in partial_sums.collect())


@dataclass(frozen=True)
class LinearModel:
    """A linear model over flattened sequences. ``weights`` holds the coefficients, followed by the intercept."""

    weights: list[float]
    name: str = DESCENT_MODEL_NAME

    @classmethod
    def load(cls, folder: Folder) -> "LinearModel":
        """Load a model written by :meth:`save`."""
        model_json = folder.read_json("model.json")
        return cls(model_json["weights"], model_json.get("name", DESCENT_MODEL_NAME))

    def save(self, folder: Folder) -> None:
        """Save the model to a new folder."""
        folder.write_json(
            "model.json", {"kind": "linear", "name": self.name, "weights": self.weights}
        )

    def predict(self, samples: DataFrame) -> DataFrame:
        """Score samples whose ``features`` are flattened sequences."""
        *coefficients, intercept = self.weights
        terms = f"zip_with(features, {array_literal(coefficients)}, (value, slope) -> value * slope)"
        predicted = (
            f"aggregate({terms}, {literal(intercept)}, (total, term) -> total + term)"
        )
        return with_columns(
            samples, {"predicted": predicted, "model_name": literal(self.name)}
        ).drop("features")


@dataclass(frozen=True)
class DescentFit:
    """The best epoch's model, the metrics history, and the training and validation sequence counts."""

    model: LinearModel
    history: list[EpochMetrics]
    n_fit: int
    n_valid: int


def fit_gradient_descent(
    train_df: DataFrame, seq_len: int, schedule: LearningRateSchedule = DEFAULT_SCHEDULE
) -> DescentFit | None:
    """Fit a model to one label's training sequences of ``seq_len`` rows, or return None if there are none to fit.

    The last 20% of each station's sequences are held out for validation.
    """
    fit_condition = (
        f"sample_no - {seq_len} < {train_split_size(f'n_train - {seq_len}')}"
    )
    with cached(
        _pack_blocks(
            train_df.selectExpr(
                "features", "actual", f"tinyint({fit_condition}) AS fits"
            ),
            seq_len,
        )
    ) as blocks:
        n_rows, n_fit, label_sum, n_features = blocks.selectExpr(
            "sum(n_rows)", "sum(n_fit)", "sum(total)", "max(width)"
        ).first()
        if not n_fit:
            return None
        n_valid = n_rows - n_fit
        label_mean = label_sum / n_fit
        n_partitions = blocks.rdd.getNumPartitions()

        def run_pass(
            state: np.ndarray, learning_rate: float
        ) -> tuple[float, float, np.ndarray]:
            weights, previous_update = state
            sums = _sum_losses_and_gradient(blocks, n_partitions, seq_len, weights)
            update = (
                MOMENTUM * previous_update
                - learning_rate / len(weights) * sums[2:] / n_fit
            )
            return (
                float(sums[0]) / n_fit,
                float(sums[1]) / n_valid,
                np.array([weights + update, update]),
            )

        initial_state = np.array(
            [np.append(np.zeros(n_features), label_mean), np.zeros(n_features + 1)]
        )
        (weights, _), history = run_epochs(run_pass, initial_state, schedule)
    return DescentFit(LinearModel(weights.tolist()), history, n_fit, n_valid)
