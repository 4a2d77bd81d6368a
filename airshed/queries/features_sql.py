"""DuckDB reference SQL for the feature queries."""

from airshed.queries.cleaning_sql import CLEAN_READINGS_SQL
from airshed.queries.shared_sql import (
    DISTINCT_READINGS,
    SERIES_WINDOW,
    band,
    calendar_features,
    category,
    expand_template,
)
from airshed.schemas import POLLUTANTS


def _lags(column: str, offsets: tuple[int, ...]) -> str:
    return expand_template(
        f"lag({column}, @) OVER ({SERIES_WINDOW}) AS {column}_lag_@", offsets
    )


def _rolling(column: str, window_sizes: tuple[int, ...]) -> str:
    suffix = (
        f"({column}) OVER ({SERIES_WINDOW} ROWS @ - 1 PRECEDING) AS {column}_rolling"
    )
    return expand_template(
        f"avg{suffix}_mean_@, stddev_samp{suffix}_std_@, min{suffix}_min_@, max{suffix}_max_@",
        window_sizes,
    )


_LAGS = ", ".join(
    [
        _lags("aqi", (1, 2, 3, 6, 12, 24)),
        *(_lags(name, (1, 3, 6, 12)) for name in POLLUTANTS),
    ]
)
_ROLLING = ", ".join(
    [
        _rolling("aqi", (3, 6, 12, 24)),
        *(_rolling(name, (3, 12, 24)) for name in POLLUTANTS),
    ]
)
_CHANGES = expand_template(
    f"""@ - lag(@) OVER ({SERIES_WINDOW}) AS @_diff_1, @ - lag(@, 2) OVER ({SERIES_WINDOW}) AS @_diff_2,
        @ / nullif(lag(@) OVER ({SERIES_WINDOW}), 0) - 1 AS @_pct_change""",
    ("aqi", *POLLUTANTS),
)
_TIME = f"""
    hour(datetime)::INT AS hour, isodow(datetime)::INT - 1 AS day_of_week, day(datetime)::INT AS day_of_month,
    month(datetime)::INT AS month, quarter(datetime)::INT AS quarter, {calendar_features("datetime")}"""
_POLLUTANT_LIST = f"[{expand_template('@', POLLUTANTS)}]"
_INTERACTIONS = f"""
    pm25 / nullif(pm10 + 1, 0) AS pm25_pm10_ratio, pm25 + pm10 AS pm_total,
    coalesce(list_sum({_POLLUTANT_LIST}), 0) AS pollutant_sum, list_avg({_POLLUTANT_LIST}) AS pollutant_mean,
    list_stddev_samp({_POLLUTANT_LIST}) AS pollutant_std, no2 * o3 AS no2_o3_product,
    temperature * humidity AS temp_humidity_product, temperature + humidity / 2 AS heat_index,
    pressure / nullif(temperature + 273.15, 0) AS pressure_temp_ratio"""
_AQI_CATEGORY = f"CASE WHEN aqi > 0 AND aqi <= 500 THEN {band('aqi', '[0, 1, 2, 3, 4, 5]')}::DOUBLE END AS aqi_category"
_HEALTH = """
    exp(-pm25 / 100) AS visibility_index, (5 * pm25 + 3 * pm10 + no2 + so2) / 10 AS respiratory_risk,
    coalesce(o3 > 100, false)::INT AS ozone_warning,
    coalesce(temperature < 10 AND pm25 > 50, false)::INT AS winter_smog_risk"""


def _select_per_reading(select_list: str) -> str:
    return f"SELECT reading_id, station_id, datetime, {select_list} FROM {DISTINCT_READINGS}"


TIME_FEATURES_SQL = _select_per_reading(_TIME)
INTERACTION_FEATURES_SQL = _select_per_reading(_INTERACTIONS)
HEALTH_INDICATORS_SQL = _select_per_reading(
    f"{_AQI_CATEGORY}, {category('nullif(aqi, -1)')} AS category, {_HEALTH}"
)
LAG_AND_CHANGE_FEATURES_SQL = _select_per_reading(f"{_LAGS}, {_CHANGES}")
ROLLING_FEATURES_SQL = _select_per_reading(_ROLLING)

# Compute and null-check every feature to validate the simplified completeness filter used in Spark.
ENGINEERED_FEATURES_SQL = f"""
    SELECT * FROM (
        SELECT *, {_LAGS}, {_ROLLING}, {_TIME}, {_INTERACTIONS}, {_AQI_CATEGORY}, {_HEALTH}, {_CHANGES}
        FROM ({CLEAN_READINGS_SQL}))
    WHERE COLUMNS(*) IS NOT NULL"""

CURRENT_CONDITIONS_SQL = f"""
    SELECT station_id, reading_id, datetime, aqi, pm25, pm10, o3, no2, temperature, humidity,
           {category("aqi")} AS category,
           {band("aqi", "['#10b981', '#f59e0b', '#ff7e5f', '#ef4444', '#991b1b', '#7f1d1d']")} AS color
    FROM ({ENGINEERED_FEATURES_SQL}) QUALIFY lead(reading_id) OVER ({SERIES_WINDOW}) IS NULL"""

FEATURE_YIELD_SQL = f"""
    SELECT station_id, count(*) FILTER (step = 1) AS stored_rows, count(*) FILTER (step = 2) AS clean_rows,
           least(clean_rows, 24) AS warmup_rows,
           clean_rows - warmup_rows - count(*) FILTER (step = 3) AS incomplete_rows,
           count(*) FILTER (step = 3) AS complete_rows, complete_rows >= 100 AS enough_to_train
    FROM (
        SELECT station_id, 1 AS step FROM readings
        UNION ALL SELECT station_id, 2 FROM ({CLEAN_READINGS_SQL})
        UNION ALL SELECT station_id, 3 FROM ({ENGINEERED_FEATURES_SQL}))
    GROUP BY station_id"""
