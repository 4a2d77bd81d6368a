"""DuckDB reference SQL for the ingest queries."""

from airshed.queries.shared_sql import (
    DAY_PART,
    DAY_PART_NAME,
    DISTINCT_READINGS,
    FINITE_VALUES,
    NOW,
    STATION_WINDOW,
    category_code,
    expand_template,
    latest_records_sql,
)
from airshed.schemas import COORDINATES, MEASURES, POLLUTANTS, SENSORS, WEATHER

_MEASURES = expand_template("@", MEASURES)
_CAST_FINITE_DOUBLE = (
    "CASE WHEN isfinite(TRY_CAST(@ AS DOUBLE)) THEN TRY_CAST(@ AS DOUBLE) END AS @"
)
_IMPUTED_WEATHER = """
    coalesce(temperature, 25) AS temperature, coalesce(humidity, 60) AS humidity,
    coalesce(pressure, 1013.25) AS pressure, coalesce(wind_speed, 2) AS wind_speed,
    coalesce(dew_point, 15) AS dew_point"""
_IMPUTATION_FLAGS = f"""
    {expand_template("(raw.@ IS NULL)::INT AS @_imputed", SENSORS)},
    ({expand_template("(raw.@ IS NULL)::BIGINT", SENSORS, " + ")}) AS total_imputed_features,
    CASE WHEN raw.aqi IS NULL THEN 'invalid' ELSE 'valid' END AS data_quality"""

VALIDATED_PAYLOADS = """(
    SELECT *, CASE
        WHEN body IS NULL THEN 'no_response'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_extract_string(doc, '$.status') IS DISTINCT FROM 'ok' THEN 'api_error'
        WHEN coalesce(len(json_keys(doc, '$.data')), 0) = 0 THEN 'empty_data' END AS reason
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM feed_payloads))"""

FEED_FLATTEN_SQL = f"""
    SELECT payload_id, station_id, collected_at AS datetime,
           floor(epoch(collected_at))::BIGINT AS timestamp_unix,
           doc ->> '$.data.city.name' AS station_name, {expand_template(_CAST_FINITE_DOUBLE, COORDINATES + MEASURES)}
    FROM (
        SELECT *, doc ->> '$.data.city.geo[0]' AS latitude, doc ->> '$.data.city.geo[1]' AS longitude,
               doc ->> '$.data.aqi' AS aqi, {expand_template("doc ->> '$.data.iaqi.@.v' AS @", POLLUTANTS)},
               doc ->> '$.data.iaqi.t.v' AS temperature, doc ->> '$.data.iaqi.h.v' AS humidity,
               doc ->> '$.data.iaqi.p.v' AS pressure, doc ->> '$.data.iaqi.w.v' AS wind_speed,
               doc ->> '$.data.iaqi.dew.v' AS dew_point
        FROM {VALIDATED_PAYLOADS} WHERE reason IS NULL)"""

FEED_REJECTS_SQL = f"""
    SELECT payload_id, station_id, collected_at, reason,
           CASE WHEN json_type(doc, '$.data') = 'VARCHAR' THEN doc ->> '$.data' END AS message
    FROM {VALIDATED_PAYLOADS} WHERE reason IS NOT NULL"""

FEED_COLLECTION_AUDIT_SQL = f"""
    SELECT station_id, count(payload_id) - count(reason) AS collected, count(reason) AS failed,
           (SELECT count(*) FROM feed_payloads f WHERE f.station_id = s.station_id) - count(payload_id)
               AS repeated_rows,
           100 * count(reason) / nullif(count(payload_id), 0) AS failed_pct,
           max(collected_at) FILTER (reason IS NULL) AS last_collected_at
    FROM (SELECT station_id FROM stations UNION SELECT station_id FROM feed_payloads) s
    LEFT JOIN {VALIDATED_PAYLOADS} USING (station_id) GROUP BY station_id"""

IMPUTED_FEED = f"""(
    SELECT station_id, datetime, payload_id, coalesce(aqi, -1) AS aqi,
           {expand_template("coalesce(@, 0) AS @", POLLUTANTS)}, {_IMPUTED_WEATHER}, {_IMPUTATION_FLAGS}
    FROM ({FEED_FLATTEN_SQL}) raw
    QUALIFY row_number() OVER (PARTITION BY station_id, datetime ORDER BY payload_id DESC) = 1)"""

FEED_INGEST_SQL = f"""
    SELECT * EXCLUDE (payload_id), {category_code("aqi")} AS aqi_category_numeric FROM {IMPUTED_FEED}"""

FEED_BACKFILL_SQL = f"""
    SELECT station_id, floor(epoch(datetime - TIMESTAMP '2025-01-30') / 43200)::INT AS slot, datetime,
           {_MEASURES}, total_imputed_features
    FROM {IMPUTED_FEED} WHERE datetime >= TIMESTAMP '2025-01-30' AND datetime < {NOW}
    QUALIFY row_number() OVER (PARTITION BY station_id, slot ORDER BY datetime) = 1"""

_DATA_LINES = r"""(
    SELECT *, station_id IS NULL OR NOT bool_and(well_formed) OVER (PARTITION BY file_id, batch) AS fails
    FROM (
        SELECT *, len(string_split(line_text, ',')) = 13 AS well_formed,
               (row_number() OVER (PARTITION BY file_id ORDER BY line_no) + 499) // 500 AS batch,
               uploaded_at - to_hours(row_number() OVER (PARTITION BY file_id ORDER BY line_no DESC) - 1)
                   AS datetime
        FROM (SELECT DISTINCT * FROM history_lines) JOIN history_files USING (file_id)
        WHERE line_no > 1 AND regexp_matches(line_text, '\S')))"""

_PARSED_LINES = f"""(
    SELECT file_id, line_no, station_id, datetime, well_formed, {expand_template(_CAST_FINITE_DOUBLE, MEASURES[:-1])}, fails
    FROM (
        SELECT *, f[13] AS aqi, f[6] AS pm25, f[7] AS pm10, f[4] AS o3, f[3] AS no2, f[5] AS so2, f[1] AS co,
               f[9] AS temperature, f[10] AS humidity, f[12] AS pressure, f[11] AS wind_speed
        FROM (SELECT *, CASE WHEN well_formed THEN string_split(line_text, ',') END AS f FROM {_DATA_LINES})))"""

HISTORY_PARSE_SQL = f"SELECT * EXCLUDE (fails) FROM {_PARSED_LINES}"

HISTORY_BATCH_AUDIT_SQL = f"""
    SELECT file_id, f.station_id, count(batch) AS n_rows, count(DISTINCT batch) AS n_batches,
           count(*) FILTER (NOT fails) AS rows_loaded,
           coalesce(array_to_string(list_sort(list(DISTINCT batch) FILTER (fails)), ','), '') AS failed_batches
    FROM history_files f LEFT JOIN {_DATA_LINES} USING (file_id) GROUP BY file_id, f.station_id"""

HISTORY_UPLOAD_SQL = f"""
    SELECT station_id, datetime, file_id, station_name,
           {expand_template("round_even(coalesce(@, -1), 0) AS @", ("aqi", *POLLUTANTS))},
           {expand_template("coalesce(@, -1) AS @", WEATHER[:-1])},
           CASE WHEN temperature > 0 AND humidity > 0 THEN temperature - (100 - humidity) / 5 ELSE -1 END
               AS dew_point,
           {category_code("raw.aqi")} AS aqi_category_numeric
    FROM {_PARSED_LINES} raw LEFT JOIN stations USING (station_id) WHERE NOT fails
    QUALIFY row_number() OVER (PARTITION BY station_id, datetime ORDER BY file_id DESC) = 1"""

_BOTH_VERSIONS = f"""(
    SELECT *, 1 AS table_version FROM {latest_records_sql("readings", "reading_id")}
    UNION ALL SELECT *, 2 FROM {latest_records_sql("reading_updates", "update_id")})"""

FEATURE_TABLE_UPSERT_SQL = f"""
    SELECT * EXCLUDE (table_version),
           ['kept', 'inserted', 'replaced'][(sum(table_version) OVER same_key)::INT] AS outcome
    FROM {_BOTH_VERSIONS} WINDOW same_key AS (PARTITION BY station_id, datetime)
    QUALIFY table_version = max(table_version) OVER same_key"""

FEATURE_TABLE_READ_SQL = f"""
    SELECT table_version, station_id, date_trunc('month', datetime)::DATE AS month_start, count(*) AS n_rows,
           min(datetime) AS first_time, max(datetime) AS last_time, avg(nullif(aqi, -1)) AS mean_aqi
    FROM {_BOTH_VERSIONS} GROUP BY ALL"""

REBUILD_FEATURE_TABLE_SQL = f"""
    SELECT station_id, datetime, {_MEASURES}, ['stored', 'history', 'feed'][load_no] AS origin,
           (count(*) OVER same_key)::INT AS n_sources
    FROM (
        SELECT *, 1 AS load_no FROM {latest_records_sql("readings", "reading_id")}
        UNION ALL BY NAME SELECT *, 2 AS load_no FROM ({HISTORY_UPLOAD_SQL})
        UNION ALL BY NAME SELECT *, 3 AS load_no FROM ({FEED_INGEST_SQL}))
    WINDOW same_key AS (PARTITION BY station_id, datetime) QUALIFY load_no = max(load_no) OVER same_key"""

QUARANTINE_CSV_BACKUP_SQL = f"""
    SELECT DISTINCT update_id, CASE WHEN station_id IS NULL THEN 'no_station' ELSE 'no_time' END AS reason,
           station_id, datetime, station_name, {FINITE_VALUES}
    FROM reading_updates WHERE station_id IS NULL OR datetime IS NULL"""

IMPUTE_STATION_MEDIAN_SQL = f"""
    SELECT reading_id, station_id, datetime, coalesce(aqi, -1) AS aqi,
           {expand_template(f"coalesce(@, median(@) OVER ({STATION_WINDOW}), 0) AS @", POLLUTANTS)}, {_IMPUTED_WEATHER}, {_IMPUTATION_FLAGS}
    FROM {DISTINCT_READINGS} raw"""

ENRICH_READINGS_SQL = f"""
    SELECT reading_id, station_id, datetime, strftime(datetime, '%Y-%m-%d %H:%M:%S') AS timestamp_text,
           floor(epoch(datetime))::BIGINT AS timestamp_unix, hour(datetime)::INT AS hour,
           isodow(datetime)::INT - 1 AS day_of_week, {expand_template("@(datetime)::INT AS @", ("day", "month", "year"))},
           (isodow(datetime) > 5)::INT AS is_weekend, {DAY_PART_NAME} AS time_of_day,
           {DAY_PART} AS time_of_day_numeric, {category_code("aqi")} AS aqi_category_numeric,
           temperature * humidity AS temp_humidity_interaction,
           temperature - (0.55 - 0.0055 * humidity) * (temperature - 14.5) AS discomfort_index,
           wind_speed * pm25 AS wind_pm25_interaction,
           pressure / nullif(temperature + 273.15, 0) AS pressure_temp_ratio
    FROM {DISTINCT_READINGS}"""
