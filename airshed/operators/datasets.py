"""Labels, chronological splits, cross-validation folds and sequences. All preserve the order of a series."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from airshed.functions.air_quality import VALID_AQI_CONDITION
from airshed.functions.times import rows_per_day
from airshed.functions.values import all_of, is_valid
from airshed.operators.frames import numeric_columns, with_columns
from airshed.operators.ranks import LENGTH_COL, POSITION_COL
from airshed.operators.series import Series, lead, preceding
from airshed.schemas import MEASURES, READING_KEY, SENSORS

TRAIN_CONDITION = "data_split = 'train'"
TEST_CONDITION = "data_split = 'test'"
LABELLED_CONDITION = "data_split <> 'latest'"
LABEL = "label"
N_FOLDS = 5
MAX_SEQUENCE_ROWS = 24
MIN_SEQUENCES = 20
FORECAST_MEASURES = ("aqi", "pm25", "pm10", "o3", "no2")
# Numeric columns that must not be used as features: the target, an identifier and raw timestamp components.
NON_FEATURE_COLUMNS = (
    "aqi",
    "reading_id",
    "timestamp_unix",
    "year",
    "month",
    "day",
    "hour",
)


@dataclass(frozen=True)
class Target:
    """A prediction target: the value of ``measure`` ``rows_ahead`` rows later. ``day`` is set for daily targets."""

    name: str
    measure: str
    rows_ahead: int
    day: int | None = None


def next_aqi(horizon: int = 1) -> list[Target]:
    """Return a single target named ``label``: the AQI ``horizon`` rows ahead."""
    return [Target(LABEL, "aqi", horizon)]


def daily_targets(
    days: int = 3,
    interval_hours: float = 1,
    measures: Sequence[str] = FORECAST_MEASURES,
) -> list[Target]:
    """Return a ``<measure>_d<day>`` target for each measure and each day up to ``days``."""
    return [
        Target(f"{measure}_d{day}", measure, day * rows_per_day(interval_hours), day)
        for day in range(1, days + 1)
        for measure in measures
    ]


def candidate_feature_columns(df: DataFrame) -> list[str]:
    """Return the columns of a cleaned or feature-engineered DataFrame that can be features, in schema order."""
    return [name for name in numeric_columns(df) if name not in NON_FEATURE_COLUMNS]


def train_split_size(count_expr: str) -> str:
    """Return a SQL expression for the training set size after holding out the last 20% of rows, rounded up."""
    return f"(({count_expr}) * 4 DIV 5)"


def valid_aqi_series(readings: DataFrame, measures: Sequence[str]) -> Series:
    """Return each station's deduplicated readings with an in-range AQI, selecting the key and ``measures``."""
    return Series.of(
        readings.where(VALID_AQI_CONDITION).selectExpr(*READING_KEY, *measures)
    ).distinct()


def with_labels(series: Series, targets: Sequence[Target]) -> Series:
    """Add the target columns and split each series chronologically.

    ``data_split`` is ``latest`` for trailing rows that lack a label, ``test`` for the last 20% of labelled
    rows and ``train`` for the rest. ``sample_no`` is zero-based and ``n_train`` is computed per series.
    """
    label_exprs = {
        target.name: lead(target.measure, target.rows_ahead) for target in targets
    }
    n_labelled = (
        f"greatest({LENGTH_COL} - {max(target.rows_ahead for target in targets)}, 0)"
    )
    return series.with_windows(label_exprs).with_columns(_split_columns(n_labelled))


def _split_columns(n_labelled: str) -> dict[str, str]:
    n_train = train_split_size(n_labelled)
    split_expr = f"IF({POSITION_COL} < {n_train}, 'train', IF({POSITION_COL} < {n_labelled}, 'test', 'latest'))"
    return {"data_split": split_expr, "sample_no": POSITION_COL, "n_train": n_train}


def drop_incomplete_samples(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Drop labelled rows with a null feature from the output of :func:`with_labels`.

    Labels are preserved and the split is recomputed.
    """
    complete_df = df.where(
        all_of([LABELLED_CONDITION, *(f"{name} IS NOT NULL" for name in features)])
    )
    samples = Series.of(complete_df).numbered().with_columns(_split_columns(LENGTH_COL))
    return samples.rows().unionByName(df.where(f"NOT {LABELLED_CONDITION}"))


def sensor_samples(readings: DataFrame) -> Series:
    """Build samples for predicting the next AQI from raw sensors, using readings where every sensor is valid."""
    complete_df = readings.where(all_of(map(is_valid, SENSORS)))
    return with_labels(valid_aqi_series(complete_df, MEASURES), next_aqi())


def expand_folds(
    df: DataFrame, position: str, length: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Explode each row into the expanding-window folds it belongs to, adding ``fold`` and ``fold_role``.

    Each fold validates on one of the last ``n_folds`` equal-sized blocks of a series and fits on all earlier rows.
    """
    fold_size = f"({length} DIV {n_folds + 1})"
    validation_start = f"{length} - ({n_folds + 1} - fold) * {fold_size}"
    exploded_df = with_columns(
        df.where(f"{fold_size} > 0"), {"fold": f"explode(sequence(1, {n_folds}))"}
    )
    folds_df = exploded_df.where(f"{position} < {validation_start} + {fold_size}")
    return with_columns(
        folds_df,
        {"fold_role": f"IF({position} < {validation_start}, 'fit', 'validate')"},
    )


def get_sequence_length(n_train: int) -> int:
    """Return a sequence model's lookback length in rows, given the number of training samples."""
    return min(MAX_SEQUENCE_ROWS, n_train // 4)


def with_sequences(samples: Series, features: Sequence[str], length: int) -> Series:
    """Add ``past_features``, the feature vectors of the previous ``length`` samples.

    Only labelled samples with a full lookback window within their own split are kept. ``features`` are
    SQL expressions. Each sequence is ordered oldest first and excludes the current sample.
    """
    steps = samples.with_columns({"step": f"array({', '.join(features)})"})
    sequences = steps.with_windows(
        {"past_features": preceding("collect_list(step)", max(length, 1))}
    )
    index_in_split = f"sample_no - IF({TRAIN_CONDITION}, 0, n_train)"
    return sequences.where(
        f"{LABELLED_CONDITION} AND {index_in_split} >= {length} AND {length} > 0"
    ).drop("step")
