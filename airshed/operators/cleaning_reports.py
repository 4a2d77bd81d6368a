"""Data quality reports on the rows removed by cleaning and the impact on each station's data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airshed.functions.statistics import pearson, sample_deviation, is_non_constant
from airshed.functions.values import (
    round_for_comparison,
    finite_or_null,
    label_by_thresholds,
    percent,
)
from airshed.operators.cleaning import (
    DEFAULT_RULES,
    REMOVED_BY,
    STEPS,
    CleaningRules,
    in_range,
)
from airshed.operators.frames import (
    aggregate,
    unpivot_measures,
    nullify_non_finite,
    get_available_columns,
    with_columns,
)
from airshed.schemas import PARTICULATES, STATION_KEY

# (threshold, grade) pairs. A grade applies when the retention percentage exceeds its threshold.
RETENTION_GRADES = ((90, "EXCELLENT"), (80, "GOOD"), (70, "FAIR"))
LOW_VARIANCE = 0.01

_IMPACT_METRICS = {
    "rows": "double(count(*))",
    "aqi_mean": "avg(aqi)",
    "aqi_std": sample_deviation("aqi"),
    "pm25_mean": "avg(pm25)",
    "pm10_mean": "avg(pm10)",
}


def audit_cleaning(flagged_df: DataFrame) -> DataFrame:
    """Report each station's rows removed per step, retention rate and grade, and AQI statistics for valid rows."""
    is_valid = f"{REMOVED_BY} IS NULL"
    retention_pct = percent(f"count_if({is_valid})", "sum(copies)")
    return aggregate(
        flagged_df,
        STATION_KEY,
        {
            "rows_in": "sum(copies)",
            "repeated": "sum(copies - 1)",
            **{step: f"count_if({REMOVED_BY} = '{step}')" for step in STEPS},
            "rows_out": f"count_if({is_valid})",
            "retention_pct": retention_pct,
            "grade": label_by_thresholds(retention_pct, ">", RETENTION_GRADES, "POOR"),
            **{
                f"aqi_{function}": f"{function}(IF({is_valid}, aqi, NULL))"
                for function in ("mean", "min", "max")
            },
        },
    )


def describe_cleaned(cleaned_df: DataFrame) -> DataFrame:
    """Return each station's time range, AQI standard deviation, and correlation between AQI and raw PM2.5."""
    return aggregate(
        cleaned_df,
        STATION_KEY,
        {
            "first_time": "min(datetime)",
            "last_time": "max(datetime)",
            "aqi_std": sample_deviation("aqi"),
            "pm25_corr": pearson("aqi", "pm25_raw"),
        },
    )


def compare_before_and_after(readings: DataFrame, cleaned_df: DataFrame) -> DataFrame:
    """Return each station's metrics before and after cleaning, with the percentage change."""

    def compute_metrics(df: DataFrame, prefix: str) -> DataFrame:
        return aggregate(
            df,
            STATION_KEY,
            {f"{prefix}_{name}": sql for name, sql in _IMPACT_METRICS.items()},
        )

    positive_or_null = {
        name: f"IF({name} > 0, {finite_or_null(name)}, NULL)"
        for name in ("aqi", *PARTICULATES)
    }
    before_df = compute_metrics(with_columns(readings, positive_or_null), "before")
    joined_df = before_df.join(
        compute_metrics(cleaned_df, "after"), list(STATION_KEY), "left"
    ).fillna({"after_rows": 0})
    stack_args = ", ".join(
        f"'{metric}', before_{metric}, after_{metric}" for metric in _IMPACT_METRICS
    )
    comparison_df = joined_df.selectExpr(
        *STATION_KEY,
        f"stack({len(_IMPACT_METRICS)}, {stack_args}) AS (metric, before_value, after_value)",
    )
    change_pct = percent("after_value - before_value", "before_value")
    return with_columns(
        comparison_df, {"change_pct": f"IF(before_value = 0, 0, {change_pct})"}
    )


def find_low_variance(
    df: DataFrame, columns: Sequence[str], threshold: float = LOW_VARIANCE
) -> DataFrame:
    """Find columns whose finite values have low variance at a station, indicating stuck sensors or placeholders."""
    variance_exprs = {
        name: f"""struct(count({name}) AS n_values,
                         IF({is_non_constant(name)}, var_samp({name}), 0) AS sample_variance,
                         NOT {is_non_constant(name)} AS is_constant)"""
        for name in columns
    }
    finite_df = with_columns(
        df, {name: finite_or_null(f"double({name})") for name in columns}
    )
    unpivoted_df = aggregate(finite_df, STATION_KEY, variance_exprs).unpivot(
        list(STATION_KEY), list(columns), "measure", "spread"
    )
    stats_df = unpivoted_df.select(*STATION_KEY, "measure", "spread.*")
    return stats_df.where(
        f"n_values >= 2 AND {round_for_comparison('sample_variance')} < {threshold}"
    )


def count_range_violations(
    readings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count null and out-of-range values per station and sensor, and the rows where that sensor fails first."""
    sensors = get_available_columns(list(rules.ranges), readings.columns)
    failure_exprs = ", ".join(
        f"IF({in_range(sensor, rules)}, NULL, '{sensor}')" for sensor in sensors
    )
    violation_types = {
        sensor: f"""CASE WHEN {sensor} IS NULL THEN 'null'
                         WHEN {sensor} < {rules.ranges[sensor][0]} THEN 'below'
                         WHEN {sensor} > {rules.ranges[sensor][1]} THEN 'above' END"""
        for sensor in sensors
    }
    flagged_df = with_columns(
        nullify_non_finite(readings), {"first_fault": f"coalesce({failure_exprs})"}
    )
    violations = unpivot_measures(
        flagged_df, [*STATION_KEY, "first_fault"], violation_types
    ).where("value IS NOT NULL")
    counts = {
        f"n_{violation}": f"count_if(value = '{violation}')"
        for violation in ("null", "below", "above")
    }
    return aggregate(
        violations,
        [*STATION_KEY, "measure"],
        {**counts, "n_removed": "count_if(measure = first_fault)"},
    )
