"""Feature engineering: lag, rolling, rate-of-change, calendar, interaction and health features.

Offsets and windows are row-based, not time-based, so 24 rows span more than a day if the series has a gap.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from airshed.functions.air_quality import category_level
from airshed.functions.times import cyclical_encodings, period_flags
from airshed.functions.values import all_of, flag, row_statistics
from airshed.operators.enrichment import WEATHER_COLUMNS
from airshed.operators.frames import (
    aggregate,
    filter_computable_exprs,
    get_available_columns,
)
from airshed.operators.ranks import POSITION_COL
from airshed.operators.rolling import rolling_steps
from airshed.operators.series import WindowExpr, Series, Step, lag
from airshed.schemas import POLLUTANTS, STATION_KEY

Offsets = Mapping[str, Sequence[int]]

LAGS: Offsets = {
    "aqi": (1, 2, 3, 6, 12, 24),
    **dict.fromkeys(POLLUTANTS, (1, 3, 6, 12)),
}
ROLLING_WINDOW_SIZES: Offsets = {
    "aqi": (3, 6, 12, 24),
    **dict.fromkeys(POLLUTANTS, (3, 12, 24)),
}
WARMUP_ROWS = max(LAGS["aqi"])
MIN_TRAINING_ROWS = 100

TIME_FEATURES = {
    "hour": "hour(datetime)",
    "day_of_week": "weekday(datetime)",
    "day_of_month": "day(datetime)",
    "month": "month(datetime)",
    "quarter": "quarter(datetime)",
    **cyclical_encodings("datetime"),
    **period_flags("datetime"),
}
HEALTH_FEATURES = {
    "aqi_category": category_level("aqi"),
    "visibility_index": "exp(-0.01 * pm25)",
    "respiratory_risk": "0.5 * pm25 + 0.3 * pm10 + 0.1 * no2 + 0.1 * so2",
    "ozone_warning": flag("o3 > 100"),
    "winter_smog_risk": flag("temperature < 10 AND pm25 > 50"),
}
# A column belongs to every group whose regex matches part of its name.
FEATURE_GROUPS = {
    "lag": "_lag_",
    "rolling": "rolling_",
    "time": "hour|day|month|weekend|rush|night",
    "interaction": "ratio|product|total|sum|mean",
    "rate_of_change": "_diff_|pct_change",
    "domain": "category|visibility|respiratory|ozone_warning|smog",
}


def lag_windows(lags: Offsets) -> dict[str, WindowExpr]:
    """Return a ``<column>_lag_<k>`` window expression for each column and row offset ``k``."""
    return {
        f"{column}_lag_{k}": lag(column, k)
        for column, offsets in lags.items()
        for k in offsets
    }


def lag_and_change_steps(lags: Offsets) -> list[Step]:
    """Return the steps that add lags, one- and two-row differences, and the relative change."""
    output_exprs = {name: name for name in lag_windows(lags)}
    for column in lags:
        output_exprs[f"{column}_diff_1"] = f"{column} - {column}_lag_1"
        output_exprs[f"{column}_diff_2"] = f"{column} - {column}_lag_2"
        output_exprs[f"{column}_pct_change"] = (
            f"try_divide({column}, {column}_lag_1) - 1"
        )
    return [
        lag_windows({column: (1, 2, *offsets) for column, offsets in lags.items()}),
        output_exprs,
    ]


def interaction_exprs(columns: Sequence[str]) -> dict[str, str]:
    """Return expressions for the ratios, products and row-wise pollutant statistics computable from ``columns``."""
    pollutants = get_available_columns(POLLUTANTS, columns)
    pollutant_stats = row_statistics(pollutants) if pollutants else {}
    exprs = {
        "pm25_pm10_ratio": "try_divide(pm25, pm10 + 1)",
        "pm_total": "pm25 + pm10",
        **{f"pollutant_{name}": sql for name, sql in pollutant_stats.items()},
        "no2_o3_product": "no2 * o3",
        "temp_humidity_product": WEATHER_COLUMNS["temp_humidity_interaction"],
        "heat_index": "temperature + 0.5 * humidity",
        "pressure_temp_ratio": WEATHER_COLUMNS["pressure_temp_ratio"],
    }
    return filter_computable_exprs(exprs, columns)


def _is_complete_expr(cleaned_columns: Sequence[str]) -> str:
    """Return a SQL predicate that is true if every feature of a cleaned row is non-null.

    Cleaning bounds all inputs, so a feature can only be null if there is too little history for the
    longest lag, a relative change divides by zero, or the row itself contains a null.
    """
    return all_of(
        [
            f"{POSITION_COL} >= {WARMUP_ROWS}",
            *(
                f"{pollutant}_lag_1 <> 0"
                for pollutant in get_available_columns(POLLUTANTS, cleaned_columns)
            ),
            *(f"{name} IS NOT NULL" for name in cleaned_columns),
        ]
    )


def with_completeness_flag(cleaned: Series) -> Series:
    """Add ``is_complete`` to flag the rows that :func:`engineer` keeps, without computing the features."""
    lag_exprs = lag_windows(
        dict.fromkeys(get_available_columns(POLLUTANTS, cleaned.columns), (1,))
    )
    flagged = cleaned.with_windows(lag_exprs).with_columns(
        {"is_complete": _is_complete_expr(cleaned.columns)}
    )
    return flagged.drop(*lag_exprs)


def with_all_features(series: Series) -> Series:
    """Add every feature computable from the available measures, keeping all rows."""
    measures = get_available_columns(list(LAGS), series.columns)
    lags, changes = lag_and_change_steps({column: LAGS[column] for column in measures})
    *initial_steps, lookback, merge, stats = rolling_steps(
        {column: ROLLING_WINDOW_SIZES[column] for column in measures}
    )
    row_exprs = filter_computable_exprs(
        {**TIME_FEATURES, **interaction_exprs(series.columns), **HEALTH_FEATURES},
        series.columns,
    )
    # Compute the lags in the last window step so that earlier steps don't carry the extra columns.
    return series.with_windows(
        *initial_steps, {**lags, **lookback}, merge, {**stats, **row_exprs, **changes}
    )


def engineer(cleaned: Series) -> Series:
    """Add all features to a cleaned series and drop rows where any feature is null."""
    return with_all_features(cleaned).where(_is_complete_expr(cleaned.columns))


def count_rows_by_stage(readings: DataFrame, cleaned: Series) -> DataFrame:
    """Count each station's stored rows and those remaining after cleaning and after feature engineering."""
    stored_counts_df = aggregate(readings, STATION_KEY, {"stored_rows": "count(*)"})
    count_exprs = {"clean_rows": "count(*)", "complete_rows": "count_if(is_complete)"}
    cleaned_counts_df = aggregate(
        with_completeness_flag(cleaned).rows(), STATION_KEY, count_exprs
    )
    warmup_rows = f"least(clean_rows, {WARMUP_ROWS})"
    return (
        stored_counts_df.join(cleaned_counts_df, list(STATION_KEY), "left")
        .fillna(0)
        .selectExpr(
            *STATION_KEY,
            "stored_rows",
            "clean_rows",
            f"{warmup_rows} AS warmup_rows",
            f"clean_rows - {warmup_rows} - complete_rows AS incomplete_rows",
            "complete_rows",
            f"complete_rows >= {MIN_TRAINING_ROWS} AS enough_to_train",
        )
    )
