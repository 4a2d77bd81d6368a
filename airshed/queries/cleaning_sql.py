"""DuckDB reference SQL for the cleaning queries."""

from airshed.queries.ingest_sql import FEATURE_TABLE_UPSERT_SQL
from airshed.queries.shared_sql import (
    DISTINCT_READINGS,
    NOW,
    PLAUSIBLE_READINGS,
    SERIES_WINDOW,
    STATION_WINDOW,
    expand_template,
)
from airshed.schemas import GASES, MEASURES, POLLUTANTS

_VALID_RANGES = """(VALUES
    (1, 'pm25', 0, 500), (2, 'pm10', 0, 600), (3, 'co', 0, 50000), (4, 'no2', 0, 400), (5, 'o3', 0, 400),
    (6, 'so2', 0, 300), (7, 'temperature', -50, 60), (8, 'humidity', 0, 100), (9, 'pressure', 800, 1200),
    (10, 'wind_speed', 0, 150)) AS ranges(rule_no, measure, lowest, highest)"""
_NON_NEGATIVE_POLLUTANTS = expand_template(
    "CASE WHEN @ >= 0 THEN @ END AS @", POLLUTANTS
)
_CENTRED_FRAME = "1 PRECEDING AND 1 FOLLOWING"


def _quantile(expr: str, probability: float) -> str:
    return f"quantile_cont({expr}, {probability}) OVER ({STATION_WINDOW})"


def _filter_by_iqr(source: str, column: str) -> str:
    q1 = _quantile(column, 0.25)
    q3 = _quantile(column, 0.75)
    margin = f"(1.5 * ({q3} - {q1}) + 1e-9)"
    return f"(SELECT * FROM {source} QUALIFY {column} BETWEEN {q1} - {margin} AND {q3} + {margin})"


def _filter_by_zscore(source: str, column: str) -> str:
    return f"""(
        SELECT *, CASE WHEN count(*) OVER s > 30 AND min({column}) OVER s < max({column}) OVER s
                  THEN ({column} - avg({column}) OVER s) / stddev_pop({column}) OVER s END AS {column}_z
        FROM {source} WINDOW s AS ({STATION_WINDOW}) QUALIFY coalesce(round(abs({column}_z), 9), 0) < 3)"""


def _filter_by_ratio(source: str) -> str:
    ratio = "pm25 / (aqi + 1)"
    bounds = f"{_quantile(ratio, 0.05)} - 1e-9 AND {_quantile(ratio, 0.95)} + 1e-9"
    return f"(SELECT * FROM {source} QUALIFY {ratio} BETWEEN {bounds})"


def _rolling_median(frame: str, alias_template: str) -> str:
    median = f"median(@) OVER ({SERIES_WINDOW} ROWS BETWEEN {frame})"
    return expand_template(
        f"CASE WHEN count(*) OVER ({STATION_WINDOW}) > 3 THEN {median} ELSE @ END AS {alias_template}",
        POLLUTANTS,
    )


def _build_cleaning_ctes(source: str) -> str:
    return f"""
    WITH unrepeated AS {source},
    plausible AS (SELECT * REPLACE ({_NON_NEGATIVE_POLLUTANTS}) FROM unrepeated WHERE aqi > 0 AND aqi < 500),
    filled AS (
        SELECT * REPLACE ({expand_template(f"coalesce(@, median(@) OVER ({STATION_WINDOW})) AS @", GASES)})
        FROM plausible WHERE pm25 IS NOT NULL AND pm10 IS NOT NULL),
    fine AS {_filter_by_zscore(_filter_by_iqr(_filter_by_iqr("filled", "aqi"), "pm25"), "pm25")},
    ordinary AS {_filter_by_zscore(_filter_by_iqr("fine", "pm10"), "pm10")},
    possible AS (
        SELECT * EXCLUDE (pm25_z, pm10_z) FROM ordinary
        WHERE pm25 <= 500 AND pm10 <= 600 AND co <= 50000 AND no2 <= 400 AND o3 <= 400 AND so2 <= 300
          AND temperature BETWEEN -50 AND 60 AND humidity BETWEEN 0 AND 100
          AND pressure BETWEEN 800 AND 1200 AND wind_speed BETWEEN 0 AND 150),
    past AS (SELECT * FROM possible WHERE datetime <= {NOW}),
    survivors AS {_filter_by_ratio("past")},
    cleaned AS (
        SELECT * REPLACE ({_rolling_median(_CENTRED_FRAME, "@")}), {expand_template("survivors.@ AS @_raw", POLLUTANTS)}
        FROM survivors)"""


def _count_step_rows(step: str) -> str:
    return f"(SELECT count(*) FROM {step} t WHERE t.station_id = s.station_id)"


CLEAN_READINGS_SQL = f"{_build_cleaning_ctes(DISTINCT_READINGS)} SELECT * FROM cleaned"

INCREMENTAL_CLEAN_REFRESH_SQL = f"""
    {_build_cleaning_ctes(f"(SELECT 0 AS reading_id, * FROM ({FEATURE_TABLE_UPSERT_SQL}))")}
    SELECT station_id, datetime, aqi, {expand_template("@", POLLUTANTS)},
           EXISTS (FROM reading_updates u WHERE u.station_id = cleaned.station_id AND u.datetime IS NOT NULL)
               AS refreshed
    FROM cleaned"""

CLEANING_AUDIT_SQL = f"""
    {_build_cleaning_ctes(DISTINCT_READINGS)}
    SELECT station_id, {_count_step_rows("readings")} AS rows_in,
           {_count_step_rows("readings")} - {_count_step_rows("unrepeated")} AS repeated,
           {_count_step_rows("unrepeated")} - {_count_step_rows("plausible")} AS invalid_aqi,
           {_count_step_rows("plausible")} - {_count_step_rows("filled")} AS missing_pm,
           {_count_step_rows("filled")} - {_count_step_rows("ordinary")} AS outliers,
           {_count_step_rows("ordinary")} - {_count_step_rows("possible")} AS out_of_range,
           {_count_step_rows("possible")} - {_count_step_rows("past")} AS future_rows,
           {_count_step_rows("past")} - count(aqi) AS ratio_trimmed,
           count(aqi) AS rows_out, 100 * count(aqi) / any_value(n) AS retention_pct,
           CASE WHEN retention_pct > 90 THEN 'EXCELLENT' WHEN retention_pct > 80 THEN 'GOOD'
                WHEN retention_pct > 70 THEN 'FAIR' ELSE 'POOR' END AS grade,
           avg(aqi) AS aqi_mean, min(aqi) AS aqi_min, max(aqi) AS aqi_max
    FROM (SELECT station_id, count(*) AS n FROM readings GROUP BY station_id) s
    LEFT JOIN survivors USING (station_id) GROUP BY station_id"""


def _impact_metrics(source: str, expr_template: str) -> str:
    aqi, pm25, pm10 = (
        expr_template.replace("@", column) for column in ("aqi", "pm25", "pm10")
    )
    return f"""(
        SELECT station_id, unnest(['rows', 'aqi_mean', 'aqi_std', 'pm25_mean', 'pm10_mean']) AS metric,
               unnest([count(*), avg({aqi}), stddev_samp({aqi}), avg({pm25}), avg({pm10})]) AS amount
        FROM {source} GROUP BY station_id)"""


CLEANING_IMPACT_SQL = f"""
    SELECT station_id, metric, b.amount AS before_value,
           CASE WHEN metric = 'rows' THEN coalesce(a.amount, 0) ELSE a.amount END AS after_value,
           CASE WHEN before_value = 0 THEN 0 ELSE 100 * (after_value - before_value) / before_value END
               AS change_pct
    FROM {_impact_metrics("readings", "CASE WHEN isfinite(@) AND @ > 0 THEN @ END")} b
    LEFT JOIN {_impact_metrics(f"({CLEAN_READINGS_SQL})", "@")} a USING (station_id, metric)"""


def _select_non_negative(*columns: str) -> str:
    return f"""(
        SELECT reading_id, station_id, datetime, {expand_template("@", columns)}
        FROM {DISTINCT_READINGS} WHERE {expand_template("@ >= 0", columns, " AND ")})"""


IQR_FILTER_SQL = f"""
    WITH first_pass AS {_filter_by_iqr(_select_non_negative("aqi", "pm25", "pm10"), "aqi")}
    SELECT * FROM {_filter_by_iqr(_filter_by_iqr("first_pass", "pm25"), "pm10")}"""

ZSCORE_FILTER_SQL = f"SELECT * FROM {_filter_by_zscore(_filter_by_zscore(_select_non_negative('pm25', 'pm10'), 'pm25'), 'pm10')}"

RATIO_TRIM_SQL = f"""
    SELECT reading_id, station_id, datetime, aqi, pm25
    FROM {_filter_by_ratio(f"(SELECT * FROM {PLAUSIBLE_READINGS} WHERE pm25 >= 0)")}"""

_UNPIVOTED_MEASURES = f"(FROM {DISTINCT_READINGS} UNPIVOT INCLUDE NULLS (x FOR measure IN ({expand_template('@', MEASURES)})))"

RANGE_VIOLATIONS_SQL = f"""
    SELECT station_id, measure, count(*) - count(x) AS n_null, count(*) FILTER (x < lowest) AS n_below,
           count(*) FILTER (x > highest) AS n_above, count(*) FILTER (is_first) AS n_removed
    FROM (
        SELECT *, rule_no = min(rule_no) OVER (PARTITION BY reading_id) AS is_first
        FROM {_UNPIVOTED_MEASURES} JOIN {_VALID_RANGES} USING (measure) WHERE x IS NULL OR x NOT BETWEEN lowest AND highest)
    GROUP BY station_id, measure"""

LOW_VARIANCE_COLUMNS_SQL = f"""
    SELECT station_id, measure, count(x) AS n_values, var_samp(x) AS sample_variance,
           min(x) = max(x) AS is_constant
    FROM {_UNPIVOTED_MEASURES} GROUP BY station_id, measure HAVING round(var_samp(x), 9) < 0.01"""

MEDIAN_SMOOTH_SQL = f"""
    SELECT reading_id, station_id, datetime,
           {_rolling_median(_CENTRED_FRAME, "@_centred")}, {_rolling_median("2 PRECEDING AND CURRENT ROW", "@_trailing")}
    FROM (SELECT * REPLACE ({_NON_NEGATIVE_POLLUTANTS}) FROM {DISTINCT_READINGS})"""
