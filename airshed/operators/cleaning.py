"""Clean each station's readings: validate, impute, remove outliers and smooth.

Step order matters, because each statistic is computed over the rows that passed the previous steps. Instead
of filtering, a step flags rows by writing its name to ``removed_by``, and later statistics exclude those rows.
A single pass therefore produces both the valid rows and an audit trail of the rejected ones.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from airshed.functions.air_quality import VALID_AQI_CONDITION
from airshed.functions.statistics import IQR_MULTIPLIER, iqr_fences, within_bounds
from airshed.functions.values import (
    FLOAT_TOLERANCE,
    all_of,
    non_negative_or_null,
    literal,
    median_of_three,
)
from airshed.operators.frames import (
    aggregate,
    nullify_non_finite,
    get_available_columns,
)
from airshed.operators.ranks import LENGTH_COL, Quantiles
from airshed.operators.series import Series, lag, lead
from airshed.schemas import GASES, PARTICULATES, POLLUTANTS

REMOVED_BY = "removed_by"
STEPS = (
    "invalid_aqi",
    "missing_pm",
    "outliers",
    "out_of_range",
    "future_rows",
    "ratio_trimmed",
)
SMOOTHING_ROWS = 3

# The physically possible range of each sensor. Bounds are inclusive.
SENSOR_RANGES = {
    "pm25": (0, 500),
    "pm10": (0, 600),
    "co": (0, 50000),
    "no2": (0, 400),
    "o3": (0, 400),
    "so2": (0, 300),
    "temperature": (-50, 60),
    "humidity": (0, 100),
    "pressure": (800, 1200),
    "wind_speed": (0, 150),
}


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds and options for the cleaning steps.

    ``centred=False`` smooths with a trailing window, avoiding lookahead. ``exact=False`` approximates medians
    and percentiles with sketches, whose size does not depend on the cardinality of a series.
    """

    iqr_multiplier: float = IQR_MULTIPLIER
    z_limit: float = 3.0
    z_above_rows: int = 30
    ratio_fractions: tuple[float, float] = (0.05, 0.95)
    ranges: Mapping[str, tuple[float, float]] = field(
        default_factory=SENSOR_RANGES.copy
    )
    centred: bool = True
    exact: bool = True


DEFAULT_RULES = CleaningRules()


def _null_if_removed(expr: str) -> str:
    return f"IF({REMOVED_BY} IS NULL, {expr}, NULL)"


def _init_removed_by(series: Series) -> Series:
    return series.settled().with_columns({REMOVED_BY: "string(NULL)"})


def _flag_invalid_rows(series: Series, **conditions: str) -> Series:
    """Set ``removed_by`` to the name of the first failed condition, unless the row is already flagged."""
    failure_exprs = ", ".join(
        f"IF({condition}, NULL, '{step}')" for step, condition in conditions.items()
    )
    return series.with_columns({REMOVED_BY: f"coalesce({REMOVED_BY}, {failure_exprs})"})


def _drop_flagged_rows(series: Series) -> Series:
    return series.where(f"{REMOVED_BY} IS NULL").drop(REMOVED_BY, "copies")


def _deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    return aggregate(nullify_non_finite(rows), rows.columns, {"copies": "count(*)"})


def _flag_iqr_outliers(
    series: Series, column: str, rules: CleaningRules, fill: Sequence[str] = ()
) -> Series:
    """Flag IQR outliers and impute nulls in the ``fill`` columns with their medians, in one pass over the same rows."""
    medians = {
        f"{name}_median": Quantiles(_null_if_removed(name), [0.5]) for name in fill
    }
    quartiles = Quantiles(_null_if_removed(column), [0.25, 0.75])
    with_stats = series.with_quantiles({"quartiles": quartiles, **medians}, rules.exact)
    imputed = with_stats.with_columns(
        {name: f"coalesce({name}, {name}_median[0])" for name in fill}
    )
    fences = iqr_fences("quartiles[0]", "quartiles[1]", rules.iqr_multiplier)
    return _flag_invalid_rows(imputed, outliers=within_bounds(column, *fences)).drop(
        "quartiles", *medians
    )


def _flag_zscore_outliers(series: Series, column: str, rules: CleaningRules) -> Series:
    """Add ``<column>_z`` and flag outliers. Short or constant series get a null z-score and are not flagged."""
    agg_functions = ("count", "avg", "stddev_pop", "min", "max")
    stats = {
        f"series_{function}": f"{function}({_null_if_removed(column)})"
        for function in agg_functions
    }
    is_eligible = f"series_count > {rules.z_above_rows} AND series_min < series_max"
    zscore = (
        f"IF({is_eligible}, try_divide({column} - series_avg, series_stddev_pop), NULL)"
    )
    scored = (
        series.with_aggregates(stats).with_columns({f"{column}_z": zscore}).drop(*stats)
    )
    return _flag_invalid_rows(
        scored,
        outliers=f"coalesce(abs({column}_z), 0) < {literal(rules.z_limit - FLOAT_TOLERANCE / 2)}",
    )


def _flag_ratio_outliers(series: Series, rules: CleaningRules) -> Series:
    ratio = "try_divide(pm25, aqi + 1)"
    with_bounds = series.with_quantiles(
        {"usual": Quantiles(_null_if_removed(ratio), rules.ratio_fractions)},
        rules.exact,
    )
    return _flag_invalid_rows(
        with_bounds, ratio_trimmed=within_bounds(ratio, "usual[0]", "usual[1]")
    ).drop("usual")


def in_range(sensor: str, rules: CleaningRules = DEFAULT_RULES) -> str:
    """Return a SQL predicate that checks a sensor's valid range. It evaluates to null for missing values."""
    lower, upper = rules.ranges[sensor]
    return f"({sensor} >= {lower} AND {sensor} <= {upper})"


def remove_iqr_outliers(
    series: Series, columns: Sequence[str], rules: CleaningRules = DEFAULT_RULES
) -> Series:
    """Drop IQR outliers one column at a time, computing each column's fences from the remaining rows."""
    series = _init_removed_by(series)
    for column in columns:
        series = _flag_iqr_outliers(series, column, rules)
    return _drop_flagged_rows(series)


def remove_zscore_outliers(
    series: Series, columns: Sequence[str], rules: CleaningRules = DEFAULT_RULES
) -> Series:
    """For each column in turn, add ``<column>_z`` and drop rows whose absolute z-score is at or above the limit."""
    series = _init_removed_by(series)
    for column in columns:
        series = _flag_zscore_outliers(series, column, rules)
    return _drop_flagged_rows(series)


def remove_ratio_outliers(
    series: Series, rules: CleaningRules = DEFAULT_RULES
) -> Series:
    """Drop rows whose PM2.5-to-AQI ratio is outside the configured quantile range for their series."""
    return _drop_flagged_rows(_flag_ratio_outliers(_init_removed_by(series), rules))


def with_rolling_medians(
    series: Series, centred: Mapping[str, str], trailing: Mapping[str, str]
) -> Series:
    """Add three-row rolling medians, given as ``{output: input}``. Series of up to three rows are not smoothed."""
    third_values = {
        **{name: lead(column, 1) for name, column in centred.items()},
        **{name: lag(column, 2) for name, column in trailing.items()},
    }
    windows, medians = {}, {}
    for name, column in {**centred, **trailing}.items():
        windows |= {
            f"{name}_previous": lag(column, 1),
            f"{name}_third": third_values[name],
        }
        median = median_of_three(column, f"{name}_previous", f"{name}_third")
        medians[name] = f"IF({LENGTH_COL} > {SMOOTHING_ROWS}, {median}, {column})"
    return series.with_windows(windows, medians)


def flag_invalid_readings(
    readings: DataFrame, now: datetime, rules: CleaningRules = DEFAULT_RULES
) -> Series:
    """Deduplicate readings, adding the occurrence count as ``copies`` and any rejecting step as ``removed_by``."""
    sensors = get_available_columns(list(rules.ranges), readings.columns)
    series = _init_removed_by(Series.of(readings).transform(_deduplicate_with_counts))
    series = series.with_columns(
        {
            name: non_negative_or_null(name)
            for name in get_available_columns(POLLUTANTS, readings.columns)
        }
    )
    series = _flag_invalid_rows(
        series,
        invalid_aqi=VALID_AQI_CONDITION,
        missing_pm="pm25 IS NOT NULL AND pm10 IS NOT NULL",
    )
    series = _flag_iqr_outliers(
        series, "aqi", rules, fill=get_available_columns(GASES, readings.columns)
    )
    for column in PARTICULATES:
        series = _flag_iqr_outliers(series, column, rules)
        series = _flag_zscore_outliers(series, column, rules).drop(f"{column}_z")
    all_in_range = all_of(in_range(sensor, rules) for sensor in sensors)
    series = _flag_invalid_rows(
        series, out_of_range=all_in_range, future_rows=f"datetime <= {literal(now)}"
    )
    return _flag_ratio_outliers(series.settled(), rules)


def smooth_valid_readings(
    flagged: Series, rules: CleaningRules = DEFAULT_RULES
) -> Series:
    """Keep rows that passed :func:`flag_invalid_readings` and smooth pollutants, saving originals as ``<name>_raw``."""
    raw_columns = {
        pollutant: f"{pollutant}_raw"
        for pollutant in get_available_columns(POLLUTANTS, flagged.columns)
    }
    valid = _drop_flagged_rows(flagged).with_columns(
        {raw_name: pollutant for pollutant, raw_name in raw_columns.items()}
    )
    return (
        with_rolling_medians(valid, raw_columns, {})
        if rules.centred
        else with_rolling_medians(valid, {}, raw_columns)
    )


def clean(
    readings: DataFrame, now: datetime, rules: CleaningRules = DEFAULT_RULES
) -> Series:
    """Return the cleaned series for each station. Readings after ``now`` are removed."""
    return smooth_valid_readings(flag_invalid_readings(readings, now, rules), rules)
