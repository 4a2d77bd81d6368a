"""DuckDB reference SQL for the final output of each streaming query, computed over the full input tables."""

from airshed.queries.features_sql import (
    CURRENT_CONDITIONS_SQL,
    LAG_AND_CHANGE_FEATURES_SQL,
    ROLLING_FEATURES_SQL,
)
from airshed.queries.ingest_sql import IMPUTED_FEED, VALIDATED_PAYLOADS
from airshed.queries.profiling_sql import TRAINING_READINESS_SQL, VALID_READINGS
from airshed.queries.shared_sql import DISTINCT_READINGS, expand_template
from airshed.schemas import IMPUTED_FLAGS

STREAM_FEED_INGEST_SQL = (
    f"SELECT * EXCLUDE ({expand_template('@', IMPUTED_FLAGS)}) FROM {IMPUTED_FEED}"
)

STREAM_DAILY_COLLECTION_SQL = f"""
    SELECT station_id, collected_at::DATE AS poll_date, count(*) - count(reason) AS collected,
           count(reason) AS failed, max(collected_at) FILTER (reason IS NULL) AS last_collected_at
    FROM {VALIDATED_PAYLOADS} GROUP BY station_id, poll_date"""

STREAM_TRAINING_READINESS_SQL = f"""
    SELECT station_id, n_rows, valid_rows, mean_aqi, last_time, usable_rows, status
    FROM ({TRAINING_READINESS_SQL})
    NATURAL JOIN (SELECT station_id, avg(aqi) AS mean_aqi FROM {VALID_READINGS} GROUP BY station_id)"""

STREAM_SERIES_FEATURES_SQL = f"""
    SELECT reading_id, station_id, datetime, aqi, COLUMNS('^aqi_lag_'), aqi_diff_1, COLUMNS('^aqi_rolling_.*_24')
    FROM {DISTINCT_READINGS} NATURAL JOIN ({LAG_AND_CHANGE_FEATURES_SQL}) NATURAL JOIN ({ROLLING_FEATURES_SQL})"""

STREAM_CURRENT_CONDITIONS_SQL = (
    f"SELECT * EXCLUDE (color) FROM ({CURRENT_CONDITIONS_SQL})"
)
