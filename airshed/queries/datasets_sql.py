"""DuckDB reference SQL for the training-set queries."""

from airshed.queries.features_sql import ENGINEERED_FEATURES_SQL
from airshed.queries.shared_sql import (
    PLAUSIBLE_READINGS,
    SERIES_WINDOW,
    STATION_WINDOW,
    expand_template,
)
from airshed.schemas import SENSORS

_KEY = "reading_id, station_id, datetime"


def _with_label_and_split(source: str) -> str:
    return f"""(
        SELECT *, CASE WHEN count(*) OVER ({STATION_WINDOW}) - row_number() OVER ({SERIES_WINDOW})
                            < ceil(count(*) OVER ({STATION_WINDOW}) / 5) THEN 'test' ELSE 'train' END AS data_split
        FROM (
            SELECT *, lead(aqi) OVER ({SERIES_WINDOW}) AS label, lead(datetime) OVER ({SERIES_WINDOW}) AS label_time
            FROM {source})
        WHERE label IS NOT NULL)"""


_SENSOR_SAMPLES = _with_label_and_split(
    f"(FROM {PLAUSIBLE_READINGS} WHERE {expand_template('@ <> -1', SENSORS, ' AND ')})"
)
_DAILY_LABELS = ", ".join(
    expand_template(
        f"lead(@, {24 * day}) OVER ({SERIES_WINDOW}) AS @_d{day}",
        ("aqi", "pm25", "pm10", "o3", "no2"),
    )
    for day in (1, 2, 3)
)

SINGLE_STEP_LABELS_SQL = f"""
    SELECT {_KEY}, aqi, label, label_time, data_split FROM {_with_label_and_split(PLAUSIBLE_READINGS)}"""

MULTI_STEP_LABELS_SQL = f"""
    SELECT * FROM (SELECT {_KEY}, {_DAILY_LABELS} FROM {PLAUSIBLE_READINGS}) WHERE COLUMNS('_d[123]$') >= 0"""

TIME_SERIES_FOLDS_SQL = f"""
    SELECT fold::INT AS fold, {_KEY},
           CASE WHEN place <= n - (6 - fold) * (n // 6) THEN 'fit' ELSE 'validate' END AS fold_role
    FROM (
        SELECT *, row_number() OVER ({SERIES_WINDOW}) AS place, count(*) OVER ({STATION_WINDOW}) AS n
        FROM {PLAUSIBLE_READINGS})
    JOIN range(1, 6) folds(fold) ON n >= 6 AND place <= n - (5 - fold) * (n // 6)"""

_OVER_TRAIN_SPLIT = "FILTER (data_split = 'train') OVER ()"

STANDARD_SCALE_SQL = f"""
    SELECT {_KEY}, data_split, label,
           {expand_template(f"(@ - avg(@) {_OVER_TRAIN_SPLIT}) / coalesce(nullif(stddev_pop(@) {_OVER_TRAIN_SPLIT}, 0), 1) AS @_scaled", SENSORS)}
    FROM {_SENSOR_SAMPLES} QUALIFY count(*) {_OVER_TRAIN_SPLIT} > 0"""

SEQUENCE_WINDOWS_SQL = f"""
    SELECT {_KEY}, data_split, label, earlier[-steps:] AS past_features
    FROM (
        SELECT *, least(24, count(*) {_OVER_TRAIN_SPLIT} // 4) AS steps,
               list([{expand_template("@", SENSORS)}]) OVER (
                   PARTITION BY station_id, data_split ORDER BY datetime, reading_id
                   ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS earlier
        FROM {_SENSOR_SAMPLES})
    WHERE steps > 0 AND len(earlier) >= steps"""

TRAINING_SET_SQL = f"""
    SELECT {_KEY}, data_split, label,
           * EXCLUDE ({_KEY}, data_split, label, label_time, station_name, aqi, hour, month)
    FROM {_with_label_and_split(f"({ENGINEERED_FEATURES_SQL})")}"""

SELECT_FEATURES_SQL = f"""
    WITH train AS (
        SELECT COLUMNS(* EXCLUDE ({_KEY}, data_split))::DOUBLE
        FROM ({TRAINING_SET_SQL}) WHERE data_split = 'train'),
    scored AS (
        SELECT feature, corr(x, label) AS r, count(*) AS n
        FROM (UNPIVOT train ON COLUMNS(* EXCLUDE (label)) INTO NAME feature VALUE x)
        GROUP BY feature HAVING n >= 3 AND min(x) < max(x) AND min(label) < max(label))
    SELECT feature, r, CASE WHEN round(r * r, 9) < 1 THEN r * r / (1 - r * r) * (n - 2) END AS f_score,
           (row_number() OVER (ORDER BY round(r * r, 9) DESC, feature))::INT AS feature_rank,
           feature_rank <= 50 AS selected
    FROM scored"""
