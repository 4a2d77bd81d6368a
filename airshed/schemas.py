"""Column groups and schema definitions for the input tables and the feature table."""

from collections.abc import Iterable

from pyspark.sql.types import StructType

POLLUTANTS = ("pm25", "pm10", "o3", "no2", "so2", "co")
PARTICULATES = ("pm25", "pm10")
GASES = ("o3", "no2", "so2", "co")
WEATHER = ("temperature", "humidity", "pressure", "wind_speed", "dew_point")
SENSORS = POLLUTANTS + WEATHER
MEASURES = ("aqi", *SENSORS)
COORDINATES = ("latitude", "longitude")
IMPUTED_FLAGS = tuple(f"{sensor}_imputed" for sensor in SENSORS)
WEATHER_INTERACTIONS = (
    "temp_humidity_interaction",
    "discomfort_index",
    "wind_pm25_interaction",
    "pressure_temp_ratio",
)
FOLD_SCORES = ("cv_r2_mean", "cv_r2_std", "cv_rmse_mean", "cv_rmse_std")

STATION_KEY = ("station_id",)
STATION_TIME_KEY = ("station_id", "datetime")
READING_KEY = ("reading_id", "station_id", "datetime")
READING_ORDER = ("datetime", "reading_id")


def build_columns_ddl(columns: Iterable[str], sql_type: str) -> str:
    """Build a DDL string that declares each of ``columns`` as ``sql_type``."""
    return ", ".join(f"{column} {sql_type}" for column in columns)


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema string, in order."""
    return StructType.fromDDL(schema).names


_OBSERVATION_SCHEMA = f"station_id STRING, datetime TIMESTAMP_NTZ, station_name STRING, {build_columns_ddl(COORDINATES + MEASURES, 'DOUBLE')}"

INPUT_SCHEMAS = {
    "stations": "station_id STRING, station_name STRING, latitude DOUBLE, longitude DOUBLE",
    "readings": f"reading_id BIGINT, {_OBSERVATION_SCHEMA}",
    "reading_updates": f"update_id BIGINT, {_OBSERVATION_SCHEMA}",
    "feed_payloads": "payload_id BIGINT, station_id STRING, collected_at TIMESTAMP_NTZ, body STRING",
    "history_files": "file_id BIGINT, station_id STRING, uploaded_at TIMESTAMP_NTZ, file_name STRING",
    "history_lines": "file_id BIGINT, line_no BIGINT, line_text STRING",
    "training_runs": (
        "run_id BIGINT, station_id STRING, trained_at TIMESTAMP_NTZ, run_mode STRING, horizon INT"
    ),
    "holdout_predictions": (
        "prediction_id BIGINT, run_id BIGINT, model_name STRING, fold INT, label_name STRING, "
        "datetime TIMESTAMP_NTZ, actual DOUBLE, predicted DOUBLE"
    ),
    "model_scores": (
        "run_id BIGINT, model_name STRING, rmse DOUBLE, mae DOUBLE, r2 DOUBLE, "
        f"{build_columns_ddl(FOLD_SCORES, 'DOUBLE')}, day_outputs ARRAY<DOUBLE>"
    ),
    "result_documents": "run_id BIGINT, station_id STRING, published_at TIMESTAMP_NTZ, body STRING",
    "model_registry": (
        "entry_id BIGINT, station_id STRING, model_name STRING, model_version BIGINT, "
        "metrics ARRAY<STRUCT<metric: STRING, score: DOUBLE>>, description STRING, artifact_path STRING"
    ),
}

# Lineage: ``origin`` names the load that wrote a row; ``source_id`` is its payload, file, reading or update ID.
FEATURE_TABLE_SCHEMA = ", ".join(
    [
        _OBSERVATION_SCHEMA,
        "station_url STRING",
        build_columns_ddl(IMPUTED_FLAGS, "INT"),
        "total_imputed_features BIGINT, data_quality STRING, timestamp_text STRING, timestamp_unix BIGINT",
        build_columns_ddl(
            ("hour", "day_of_week", "day", "month", "year", "is_weekend"), "INT"
        ),
        "time_of_day STRING, time_of_day_numeric INT, aqi_category_numeric BIGINT",
        build_columns_ddl(WEATHER_INTERACTIONS, "DOUBLE"),
        "origin STRING, source_id BIGINT",
    ]
)
