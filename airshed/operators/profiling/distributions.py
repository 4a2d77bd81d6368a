"""Distribution statistics for the measures: moments, quantiles, health categories and outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airshed.functions.air_quality import SHORT_BAND_NAMES
from airshed.functions.statistics import (
    iqr_fences,
    sample_kurtosis,
    sample_skewness,
    within_bounds,
)
from airshed.functions.values import array_literal, is_in, percent, valid
from airshed.operators.frames import (
    aggregate,
    unpivot_measures,
    get_available_columns,
    with_columns,
)
from airshed.operators.profiling.patterns import aqi_means
from airshed.operators.ranks import Quantiles
from airshed.operators.series import Series
from airshed.schemas import MEASURES, STATION_KEY

SUMMARY_MEASURES = (
    "aqi",
    "pm25",
    "pm10",
    "o3",
    "temperature",
    "humidity",
    "wind_speed",
    "pressure",
)
OUTLIER_MEASURES = ("aqi", "pm25", "pm10", "temperature", "humidity")
NETWORK_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

_STATION_MEASURE_KEY = [*STATION_KEY, "measure"]


def measure_figures(
    readings: DataFrame, measures: Sequence[str] = SUMMARY_MEASURES, exact: bool = True
) -> DataFrame:
    """Compute the statistics for :func:`summary` and :func:`outliers` per station and measure, in one pass."""
    measures = get_available_columns(measures, readings.columns)
    values_df = readings.selectExpr(
        *STATION_KEY, "reading_id", *(f"{valid(name)} AS {name}" for name in measures)
    )
    quantile_specs = {
        f"{name}_quartiles": Quantiles(name, [0.25, 0.5, 0.75]) for name in measures
    }
    quartiles_df = (
        Series.of(values_df, order=["reading_id"])
        .with_quantiles(quantile_specs, exact)
        .rows()
    )
    quartile_exprs = {
        name: [f"{name}_quartiles[{i}]" for i in range(3)] for name in measures
    }
    stack_args = ", ".join(
        ", ".join([str(index), name, *quartile_exprs[name]])
        for index, name in enumerate(measures)
    )
    stack_expr = f"stack({len(measures)}, {stack_args}) AS (measure_no, value, lower_value, middle_value, upper_value)"
    agg_exprs = {
        "n_valid": "count(value)",
        **{
            f"{function}_value": f"{function}(value)"
            for function in ("mean", "std", "min", "max")
        },
        "skewness": sample_skewness("value"),
        "kurtosis": sample_kurtosis("value"),
        "q1": "max(lower_value)",
        "median_value": "max(middle_value)",
        "q3": "max(upper_value)",
        "n_outliers": f"count_if(NOT {within_bounds('value', *iqr_fences('lower_value', 'upper_value'))})",
    }
    stats_df = aggregate(
        quartiles_df.selectExpr(*STATION_KEY, stack_expr),
        [*STATION_KEY, "measure_no"],
        agg_exprs,
    )
    return with_columns(stats_df, {"measure": f"{array_literal(measures)}[measure_no]"})


def summary(stats: DataFrame) -> DataFrame:
    """Select count, mean, standard deviation, min, max, quartiles, skewness and kurtosis per station and measure."""
    quantiles = ("min_value", "q1", "median_value", "q3", "max_value")
    return stats.select(
        *_STATION_MEASURE_KEY,
        "n_valid",
        "mean_value",
        "std_value",
        *quantiles,
        "skewness",
        "kurtosis",
    )


def outliers(stats: DataFrame, measures: Sequence[str] = OUTLIER_MEASURES) -> DataFrame:
    """Return the quartiles, IQR fences and exact count of values outside them, per station and measure."""
    lower, upper = iqr_fences("q1", "q3")
    return stats.where(f"n_valid > 0 AND {is_in('measure', measures)}").selectExpr(
        *_STATION_MEASURE_KEY,
        *("n_valid", "q1", "q3"),
        f"{lower} AS lower_bound",
        f"{upper} AS upper_bound",
        "n_outliers",
        f"{percent('n_outliers', 'n_valid')} AS outlier_pct",
    )


def describe_measures(
    readings: DataFrame, measures: Sequence[str] = SUMMARY_MEASURES
) -> DataFrame:
    """Compute the :func:`summary` report directly from readings."""
    return summary(measure_figures(readings, measures))


def count_outliers(
    readings: DataFrame, measures: Sequence[str] = OUTLIER_MEASURES, exact: bool = True
) -> DataFrame:
    """Compute the :func:`outliers` report directly from readings."""
    return outliers(measure_figures(readings, measures, exact), measures)


def compute_category_distribution(readings: DataFrame) -> DataFrame:
    """Compute the count and percentage of each station's valid readings in each health category."""
    return category_distribution_from_means(aqi_means(readings, ["category_code"]))


def category_distribution_from_means(means: DataFrame) -> DataFrame:
    """Build the :func:`compute_category_distribution` report from precomputed aggregates.

    ``means`` is the output of :func:`~airshed.operators.profiling.patterns.aqi_means`.
    """
    return means.where("category_code IS NOT NULL").selectExpr(
        *STATION_KEY,
        "category_code",
        f"element_at({array_literal(SHORT_BAND_NAMES)}, category_code) AS category_name",
        "n_rows",
        f"{percent('n_rows', 'sum(n_rows) OVER (PARTITION BY station_id)')} AS share_pct",
    )


def compute_network_quantiles(readings: DataFrame) -> DataFrame:
    """Compute each measure's exact min and max and approximate quantiles across all stations.

    The quantiles come from a single mergeable sketch per measure.
    """
    values_df = unpivot_measures(
        readings,
        [],
        {
            name: valid(name)
            for name in get_available_columns(MEASURES, readings.columns)
        },
    )
    agg_exprs = {
        "n_valid": "count(*)",
        "min_value": "min(value)",
        "max_value": "max(value)",
        "estimates": Quantiles("value", list(NETWORK_QUANTILES.values())).estimated(),
    }
    stats_df = aggregate(values_df.where("value IS NOT NULL"), ["measure"], agg_exprs)
    quantile_exprs = (
        f"estimates[{i}] AS {name}" for i, name in enumerate(NETWORK_QUANTILES)
    )
    return stats_df.selectExpr(
        "measure", "n_valid", "min_value", *quantile_exprs, "max_value"
    )
