"""Data quality reports: table shape, missing values, duplicates and training readiness."""

from collections import Counter

from pyspark.sql import DataFrame

from airshed.functions.times import SECONDS_PER_DAY, rows_per_day, seconds_between
from airshed.functions.values import (
    MISSING_MARKER,
    label_by_thresholds,
    is_valid,
    literal,
    percent,
    valid,
)
from airshed.operators.frames import (
    aggregate,
    numeric_columns,
    get_available_columns,
    with_columns,
)
from airshed.schemas import (
    POLLUTANTS,
    READING_KEY,
    STATION_KEY,
    STATION_TIME_KEY,
    WEATHER,
    WEATHER_INTERACTIONS,
)

COLUMN_FAMILIES = {
    "pollutant": ("aqi", *POLLUTANTS),
    "weather": WEATHER,
    "temporal": (
        "hour",
        "day",
        "month",
        "year",
        "day_of_week",
        "is_weekend",
        "time_of_day_numeric",
    ),
    "engineered": WEATHER_INTERACTIONS,
}
# Minimum number of labelled rows a station needs for each readiness status.
MIN_ROWS_BY_STATUS = {"EXCELLENT": 50, "GOOD": 20, "LIMITED": 10}
HORIZON_DAYS = 3


def _get_non_key_dtypes(readings: DataFrame) -> list[tuple[str, str]]:
    return [
        (name, sql_type)
        for name, sql_type in readings.dtypes
        if name not in READING_KEY
    ]


def station_totals(readings: DataFrame) -> DataFrame:
    """Compute the per-station aggregates used by the overview, missing values and quality score reports.

    Pass the result to those reports as ``totals`` so that they can share one scan.
    """
    has_valid_aqi = is_valid("aqi")
    agg_exprs = {
        "n_rows": "count(*)",
        "valid_rows": f"count_if({has_valid_aqi})",
        "first_time": f"min(IF({has_valid_aqi}, datetime, NULL))",
        "last_time": f"max(IF({has_valid_aqi}, datetime, NULL))",
    }
    for name, sql_type in _get_non_key_dtypes(readings):
        is_nan = f"isnan({name})" if sql_type in ("double", "float") else "false"
        is_sentinel = (
            f"{name} = {MISSING_MARKER}"
            if name in COLUMN_FAMILIES["pollutant"]
            else "false"
        )
        agg_exprs[f"{name}_nulls"] = f"count_if({name} IS NULL OR {is_nan})"
        agg_exprs[f"{name}_markers"] = f"count_if({is_sentinel})"
    return aggregate(readings, STATION_KEY, agg_exprs)


def overview(readings: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Report each station's row count and column counts by data type and family.

    The result is in long format, with ``section``, ``item`` and ``amount`` columns.
    """
    type_counts = Counter(sql_type for _, sql_type in readings.dtypes)
    items = [
        ("shape", "rows", "n_rows"),
        ("shape", "columns", len(readings.columns)),
        ("shape", "numeric_columns", len(numeric_columns(readings))),
        *(("type", sql_type, count) for sql_type, count in type_counts.items()),
        *(
            ("family", family, len(get_available_columns(names, readings.columns)))
            for family, names in COLUMN_FAMILIES.items()
        ),
    ]
    stack_args = ", ".join(
        f"'{section}', {literal(item)}, bigint({amount})"
        for section, item, amount in items
    )
    totals_df = totals or station_totals(readings)
    return totals_df.selectExpr(
        *STATION_KEY, f"stack({len(items)}, {stack_args}) AS (section, item, amount)"
    )


def missing_values(readings: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Report each station's columns that contain nulls, NaN or, for pollutants, the missing-value sentinel."""
    dtypes = _get_non_key_dtypes(readings)
    stack_args = ", ".join(
        f"'{name}', {name}_nulls, {name}_markers" for name, _ in dtypes
    )
    missing_counts_df = (totals or station_totals(readings)).selectExpr(
        *STATION_KEY,
        "n_rows",
        f"stack({len(dtypes)}, {stack_args}) AS (column_name, null_count, marker_count)",
    )
    return missing_counts_df.where("null_count > 0 OR marker_count > 0").selectExpr(
        *STATION_KEY,
        "column_name",
        "null_count",
        f"{percent('null_count', 'n_rows')} AS null_pct",
        "marker_count",
        f"{percent('marker_count', 'n_rows')} AS marker_pct",
    )


def repeats(readings: DataFrame) -> DataFrame:
    """Count duplicate timestamps and exact duplicate rows per station, excluding first occurrences."""
    per_reading_df = aggregate(readings, READING_KEY, {"copies": "count(*)"})
    per_timestamp_df = aggregate(
        per_reading_df,
        STATION_TIME_KEY,
        {"copies": "sum(copies)", "readings": "count(*)"},
    )
    return aggregate(
        per_timestamp_df,
        STATION_KEY,
        {
            "n_rows": "sum(copies)",
            "repeated_times": "sum(copies) - count(*)",
            "repeated_rows": "sum(copies) - sum(readings)",
        },
    )


def compute_coverage(readings: DataFrame) -> DataFrame:
    """Compute each station's row count, valid AQI count and mean, and time range. Supports streaming input."""
    return aggregate(
        readings,
        STATION_KEY,
        {
            "n_rows": "count(*)",
            "valid_rows": f"count_if({is_valid('aqi')})",
            "mean_aqi": f"avg({valid('aqi')})",
            "first_time": "min(datetime)",
            "last_time": "max(datetime)",
        },
    )


def with_readiness(
    coverage: DataFrame, interval_hours: float = 1, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Add the training readiness status for a forecast horizon to the output of :func:`compute_coverage`.

    Stations with insufficient data also get a recommended action in ``advice``.
    """
    daily_rows = rows_per_day(interval_hours)
    usable_rows = f"greatest(valid_rows - {horizon_days * daily_rows}, 0)"
    is_insufficient = f"{usable_rows} < {MIN_ROWS_BY_STATUS['LIMITED']}"
    feasible_days = f"int((valid_rows - {MIN_ROWS_BY_STATUS['GOOD']}) DIV {daily_rows})"
    status_thresholds = [
        (min_rows, status) for status, min_rows in MIN_ROWS_BY_STATUS.items()
    ]
    return with_columns(
        coverage,
        {
            "valid_pct": percent("valid_rows", "n_rows"),
            "span_days": f"double({seconds_between('first_time', 'last_time')}) / {SECONDS_PER_DAY}",
            "usable_rows": usable_rows,
            "status": label_by_thresholds(
                usable_rows, ">=", status_thresholds, "INSUFFICIENT"
            ),
            "advice": f"""CASE WHEN NOT {is_insufficient} THEN NULL
                               WHEN {feasible_days} >= 1 THEN 'shorter_horizon'
                               WHEN valid_rows - 1 >= {MIN_ROWS_BY_STATUS["LIMITED"]} THEN 'single_step'
                               ELSE 'collect_more' END""",
            "advised_days": f"IF({is_insufficient} AND {feasible_days} >= 1, {feasible_days}, NULL)",
        },
    )
