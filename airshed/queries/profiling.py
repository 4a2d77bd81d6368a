"""Queries for the profiling and status jobs and their individual reports."""

from pyspark.sql import DataFrame, SparkSession

from airshed.operators.profiling import (
    correlations,
    distributions,
    headline,
    patterns,
    quality,
)
from airshed.plans.profiling import check_status, profile_table
from airshed.sources.inputs import ensure_min_parallelism, read_table
from airshed.workspace import Workspace


def station_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full data profile and return summary metrics per station."""
    return profile_table(
        read_table(spark, data_dir, "readings"), Workspace.scratch(spark)
    )


def training_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each station has enough valid history for a three-day model, and recommend an action if not."""
    readiness_df = check_status(
        read_table(spark, data_dir, "readings"), Workspace.scratch(spark)
    )
    count_cols = ("n_rows", "valid_rows", "valid_pct")
    time_cols = ("first_time", "last_time", "span_days")
    return readiness_df.selectExpr(
        "station_id",
        *count_cols,
        *time_cols,
        "usable_rows",
        "status",
        "advice",
        "advised_days"
    )


def data_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per station and column counts by data type and group."""
    return quality.overview(read_table(spark, data_dir, "readings"))


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proportion of rows with a valid AQI and the time range covered per station."""
    return headline.quality_score(read_table(spark, data_dir, "readings"))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns with missing or sentinel values per station."""
    return quality.missing_values(read_table(spark, data_dir, "readings"))


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate timestamps and duplicate rows per station."""
    return quality.repeats(read_table(spark, data_dir, "readings"))


def statistical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics for eight key measures per station."""
    return distributions.describe_measures(read_table(spark, data_dir, "readings"))


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each AQI health category per station."""
    return distributions.compute_category_distribution(
        read_table(spark, data_dir, "readings")
    )


def outlier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR bounds and outlier counts for five measures per station."""
    return distributions.count_outliers(read_table(spark, data_dir, "readings")).drop(
        "q1", "q3"
    )


def approx_outlier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles, IQR bounds and outlier counts for five measures per station."""
    return distributions.count_outliers(
        read_table(spark, data_dir, "readings"), exact=False
    ).drop("outlier_pct")


def approx_quantile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and tail quantiles for each measure across all stations."""
    return distributions.compute_network_quantiles(
        ensure_min_parallelism(read_table(spark, data_dir, "readings"))
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between eleven measures per station."""
    return correlations.correlate_measures(
        ensure_min_parallelism(read_table(spark, data_dir, "readings"))
    )


def aqi_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank measures by correlation with AQI per station and classify the correlation strength."""
    aqi_corr_df = correlations.correlate_measures(
        read_table(spark, data_dir, "readings"), leading=1
    )
    return correlations.rank_aqi_correlations(aqi_corr_df)


def collinear_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated pairs of measures per station, where one is redundant as a model feature."""
    return correlations.find_collinear_pairs(correlation_matrix(spark, data_dir))


def hourly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean AQI by station and hour, and identify the hours with the highest and lowest means."""
    return patterns.summarise_by_hour(
        patterns.aqi_means(read_table(spark, data_dir, "readings"), ["hour"])
    )


def time_of_day_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean AQI by station and time of day (night, morning, afternoon, evening)."""
    return patterns.summarise_by_time_of_day(hourly_pattern(spark, data_dir))


def weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean AQI by station and day of week."""
    return patterns.summarise_by_weekday(
        patterns.aqi_means(read_table(spark, data_dir, "readings"), ["day_of_week"])
    )


def weekend_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday AQI per station."""
    return patterns.compute_weekend_effect(weekday_pattern(spark, data_dir))


def monthly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean AQI over each station's history, and identify the highest and lowest months."""
    return patterns.summarise_by_month(
        patterns.aqi_means(read_table(spark, data_dir, "readings"), ["month"])
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each station's monthly AQI trend is worsening or improving."""
    return patterns.compute_monthly_trend(monthly_pattern(spark, data_dir))
