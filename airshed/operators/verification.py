"""Verification of published forecasts against the observed AQI."""

from datetime import datetime

from pyspark.sql import DataFrame

from airshed.functions.air_quality import VALID_AQI_CONDITION, band_name
from airshed.functions.values import round_for_comparison, literal
from airshed.operators.frames import aggregate, with_columns
from airshed.schemas import STATION_KEY, STATION_TIME_KEY


def daily_observations(readings: DataFrame, now: datetime) -> DataFrame:
    """Return each station's daily mean AQI as ``actual``, using the latest version of each reading before ``now``."""
    past = readings.where(f"datetime < {literal(now)}")
    latest = aggregate(past, STATION_TIME_KEY, {"aqi": "max_by(aqi, reading_id)"})
    valid_readings = with_columns(
        latest.where(VALID_AQI_CONDITION), {"forecast_date": "date(datetime)"}
    )
    return aggregate(
        valid_readings, [*STATION_KEY, "forecast_date"], {"actual": "avg(aqi)"}
    )


def verify_forecasts(
    forecasts: DataFrame, readings: DataFrame, now: datetime
) -> DataFrame:
    """Compute forecast counts and, where observations exist, error metrics per station, model and forecast day.

    The join key is station and date, so a skewed station is distributed across partitions by day.
    """
    joined = forecasts.join(
        daily_observations(readings, now), [*STATION_KEY, "forecast_date"], "left"
    )
    return aggregate(
        joined,
        [*STATION_KEY, "model_name", "forecast_day"],
        {
            "n_forecasts": "count(*)",
            "n_verified": "count(actual)",
            "bias": "avg(aqi - actual)",
            "mae": "avg(abs(aqi - actual))",
            "rmse": "sqrt(avg(pow(aqi - actual, 2)))",
            "category_hit_rate": f"avg(int({band_name('aqi')} = {band_name(round_for_comparison('actual'))}))",
        },
    )
