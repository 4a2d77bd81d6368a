"""Derived columns stored with each reading in the feature table."""

from pyspark.sql import DataFrame

from airshed.functions.air_quality import category_code
from airshed.functions.times import (
    day_part_name,
    day_part_number,
    epoch_seconds,
    period_flags,
    format_timestamp,
)
from airshed.functions.values import literal
from airshed.operators.frames import filter_computable_exprs, with_columns
from airshed.schemas import FEATURE_TABLE_SCHEMA, column_names

CALENDAR_COLUMNS = {
    "timestamp_text": format_timestamp("datetime"),
    "timestamp_unix": epoch_seconds("datetime"),
    "hour": "hour(datetime)",
    "day_of_week": "weekday(datetime)",
    "day": "day(datetime)",
    "month": "month(datetime)",
    "year": "year(datetime)",
    "is_weekend": period_flags("datetime")["is_weekend"],
    "time_of_day": day_part_name(day_part_number("hour(datetime)")),
    "time_of_day_numeric": day_part_number("hour(datetime)"),
}
WEATHER_COLUMNS = {
    "temp_humidity_interaction": "temperature * humidity",
    "discomfort_index": "temperature - (0.55 - 0.0055 * humidity) * (temperature - 14.5)",
    "wind_pm25_interaction": "wind_speed * pm25",
    "pressure_temp_ratio": "try_divide(pressure, temperature + 273.15)",
}
DERIVED_COLUMNS = (*CALENDAR_COLUMNS, "aqi_category_numeric", *WEATHER_COLUMNS)


def add_derived_columns(readings: DataFrame) -> DataFrame:
    """Add calendar, AQI category and weather interaction columns, skipping any that already exist.

    A derived column defaults to 0 if a measure it depends on is missing from the schema.
    """
    measure_exprs = {
        "aqi_category_numeric": f"bigint({category_code('aqi')})",
        **WEATHER_COLUMNS,
    }
    default_exprs = {
        "aqi_category_numeric": "0L",
        **dict.fromkeys(WEATHER_COLUMNS, "0D"),
    }
    derived_exprs = {
        **CALENDAR_COLUMNS,
        **default_exprs,
        **filter_computable_exprs(measure_exprs, readings.columns),
    }
    return with_columns(
        readings,
        {
            name: sql
            for name, sql in derived_exprs.items()
            if name not in readings.columns
        },
    )


def to_feature_rows(readings: DataFrame, origin: str, id_column: str) -> DataFrame:
    """Convert readings to the feature table schema. The input must already have its imputation columns."""
    provenance = {
        "station_url": "''",
        "origin": literal(origin),
        "source_id": id_column,
    }
    return with_columns(add_derived_columns(readings), provenance).selectExpr(
        *column_names(FEATURE_TABLE_SCHEMA)
    )
