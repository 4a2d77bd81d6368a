"""Summary metrics for each station's data profile."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from airshed.functions.times import SECONDS_PER_DAY, seconds_between
from airshed.functions.values import percent
from airshed.operators.frames import aggregate
from airshed.operators.profiling.quality import station_totals
from airshed.schemas import STATION_KEY


def quality_score(readings: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Compute each station's percentage of rows with a valid AQI and the number of whole days those rows span."""
    return (totals or station_totals(readings)).selectExpr(
        *STATION_KEY,
        "n_rows",
        "valid_rows",
        f"{percent('valid_rows', 'n_rows')} AS quality_pct",
        "first_time",
        "last_time",
        f"{seconds_between('first_time', 'last_time')} DIV {SECONDS_PER_DAY} AS span_days",
    )


def build_station_summary(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Join precomputed reports into one summary row per station, without rescanning the readings."""
    aqi_condition = "measure = 'aqi'"
    hour_exprs = {
        "peak_hour": "max(IF(is_peak, hour, NULL))",
        "best_hour": "max(IF(is_best, hour, NULL))",
    }
    aqi_stats_df = reports["statistical_summary"].where(aqi_condition)
    metric_dfs = [
        reports["quality_score"],
        aqi_stats_df.selectExpr(
            *STATION_KEY, "mean_value AS mean_aqi", "median_value AS median_aqi"
        ),
        aggregate(reports["hourly_pattern"], STATION_KEY, hour_exprs),
        reports["weekend_effect"].selectExpr(*STATION_KEY, "difference AS weekend_gap"),
        reports["aqi_correlations"]
        .where("measure = 'pm25'")
        .selectExpr(*STATION_KEY, "r AS pm25_corr"),
        reports["outliers"]
        .where(aqi_condition)
        .selectExpr(*STATION_KEY, "n_outliers AS aqi_outliers"),
    ]
    return reduce(lambda acc, df: acc.join(df, list(STATION_KEY), "left"), metric_dfs)
