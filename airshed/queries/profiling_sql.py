"""DuckDB reference SQL for the profiling queries."""

from itertools import combinations

from airshed.queries.shared_sql import (
    DAY_PART,
    DAY_PART_NAME,
    STATION_WINDOW,
    category_code,
    expand_template,
)
from airshed.schemas import COORDINATES, MEASURES, POLLUTANTS

VALID_READINGS = f"""(
    SELECT station_id, datetime, {expand_template("CASE WHEN isfinite(@) AND @ <> -1 THEN @ END AS @", MEASURES)}
    FROM readings)"""
_VALID_AQI = f"(FROM {VALID_READINGS} WHERE aqi IS NOT NULL)"


def _unpivot_measures(measures: str) -> str:
    return (
        f"(FROM {VALID_READINGS} UNPIVOT INCLUDE NULLS (x FOR measure IN ({measures})))"
    )


def _is_first(sort_order: str) -> str:
    return f"row_number() OVER ({STATION_WINDOW} ORDER BY round(mean_aqi, 9) {sort_order}) = 1"


QUALITY_SCORE_SQL = f"""
    SELECT station_id, count(*) AS n_rows, count(aqi) AS valid_rows, 100 * valid_rows / n_rows AS quality_pct,
           min(datetime) FILTER (aqi IS NOT NULL) AS first_time,
           max(datetime) FILTER (aqi IS NOT NULL) AS last_time,
           floor(epoch(last_time - first_time) / 86400)::BIGINT AS span_days
    FROM {VALID_READINGS} GROUP BY station_id"""

TRAINING_READINESS_SQL = f"""
    SELECT station_id, count(*) AS n_rows, count(aqi) AS valid_rows, 100 * valid_rows / n_rows AS valid_pct,
           min(datetime) AS first_time, max(datetime) AS last_time,
           epoch(last_time - first_time) / 86400 AS span_days, greatest(valid_rows - 72, 0) AS usable_rows,
           CASE WHEN usable_rows >= 50 THEN 'EXCELLENT' WHEN usable_rows >= 20 THEN 'GOOD'
                WHEN usable_rows >= 10 THEN 'LIMITED' ELSE 'INSUFFICIENT' END AS status,
           CASE WHEN valid_rows < 11 THEN 'collect_more' WHEN valid_rows < 44 THEN 'single_step'
                WHEN valid_rows < 82 THEN 'shorter_horizon' END AS advice,
           CASE WHEN valid_rows BETWEEN 44 AND 67 THEN 1 WHEN valid_rows BETWEEN 68 AND 81 THEN 2 END
               AS advised_days
    FROM {VALID_READINGS} GROUP BY station_id"""

MISSING_PROFILE_SQL = f"""
    SELECT station_id, column_name, count(*) FILTER (x IS NULL OR isnan(x)) AS null_count,
           100 * null_count / count(*) AS null_pct,
           count(*) FILTER (x = -1 AND column_name IN ('aqi', {expand_template("'@'", POLLUTANTS)})) AS marker_count,
           100 * marker_count / count(*) AS marker_pct
    FROM (SELECT * REPLACE (length(station_name)::DOUBLE AS station_name) FROM readings)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (station_name, {expand_template("@", COORDINATES + MEASURES)}))
    GROUP BY station_id, column_name HAVING null_count + marker_count > 0"""

DUPLICATE_PROFILE_SQL = """
    SELECT station_id, sum(copies)::BIGINT AS n_rows, n_rows - count(DISTINCT datetime) AS repeated_times,
           n_rows - count(*) AS repeated_rows
    FROM (SELECT *, count(*) AS copies FROM readings GROUP BY ALL) GROUP BY station_id"""

STATISTICAL_SUMMARY_SQL = f"""
    SELECT station_id, measure, count(x) AS n_valid, avg(x) AS mean_value, stddev_samp(x) AS std_value,
           min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS median_value,
           quantile_cont(x, 0.75) AS q3, max(x) AS max_value,
           CASE WHEN n_valid < 3 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE skewness(centred) END AS skewness,
           CASE WHEN n_valid < 4 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE kurtosis(centred) END AS kurtosis
    FROM (
        SELECT *, x - avg(x) OVER (PARTITION BY station_id, measure) AS centred
        FROM {_unpivot_measures("aqi, pm25, pm10, o3, temperature, humidity, wind_speed, pressure")})
    GROUP BY station_id, measure"""

CATEGORY_DISTRIBUTION_SQL = f"""
    SELECT station_id, category_code,
           ['Good', 'Moderate', 'Unhealthy for Sensitive', 'Unhealthy', 'Very Unhealthy', 'Hazardous']
               [category_code] AS category_name,
           count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER ({STATION_WINDOW}) AS share_pct
    FROM (SELECT station_id, {category_code("aqi")}::INT AS category_code FROM {_VALID_AQI})
    GROUP BY station_id, category_code"""

OUTLIER_PROFILE_SQL = f"""
    SELECT station_id, measure, count(*) AS n_valid, lower_bound, upper_bound,
           count(*) FILTER (x < lower_bound - 1e-9 OR x > upper_bound + 1e-9) AS n_outliers,
           100 * n_outliers / n_valid AS outlier_pct
    FROM (
        SELECT *, 2.5 * quantile_cont(x, 0.25) OVER m - 1.5 * quantile_cont(x, 0.75) OVER m AS lower_bound,
                  2.5 * quantile_cont(x, 0.75) OVER m - 1.5 * quantile_cont(x, 0.25) OVER m AS upper_bound
        FROM {_unpivot_measures("aqi, pm25, pm10, temperature, humidity")} WHERE x IS NOT NULL
        WINDOW m AS (PARTITION BY station_id, measure))
    GROUP BY station_id, measure, lower_bound, upper_bound"""

CORRELATION_MATRIX_SQL = f"WITH valid AS {VALID_READINGS} " + " UNION ALL ".join(f"""
    SELECT station_id, '{a}' AS measure_a, '{b}' AS measure_b, count({a} + {b}) AS n_pairs,
           CASE WHEN count(DISTINCT {a} + 0 * {b}) > 1 AND count(DISTINCT {b} + 0 * {a}) > 1
                THEN corr({a}, {b}) END AS r
    FROM valid GROUP BY station_id""" for a, b in combinations(MEASURES[:-1], 2))

AQI_CORRELATIONS_SQL = f"""
    SELECT station_id, measure_b AS measure, r,
           (row_number() OVER ({STATION_WINDOW} ORDER BY round(r, 9) DESC, measure_b))::INT AS corr_rank,
           CASE WHEN abs(round(r, 9)) > 0.7 THEN 'Strong' WHEN abs(round(r, 9)) > 0.4 THEN 'Moderate'
                ELSE 'Weak' END AS strength,
           CASE WHEN round(r, 9) > 0 THEN 'positive' ELSE 'negative' END AS direction
    FROM ({CORRELATION_MATRIX_SQL}) WHERE measure_a = 'aqi' AND r IS NOT NULL"""

COLLINEAR_PAIRS_SQL = (
    f"SELECT * FROM ({CORRELATION_MATRIX_SQL}) WHERE round(abs(r), 9) > 0.85"
)

HOURLY_PATTERN_SQL = f"""
    SELECT *, {_is_first("DESC, hour")} AS is_peak, {_is_first("ASC, hour")} AS is_best
    FROM (
        SELECT station_id, hour(datetime)::INT AS hour, count(*) AS n_rows, avg(aqi) AS mean_aqi
        FROM {_VALID_AQI} GROUP BY ALL)"""

TIME_OF_DAY_PATTERN_SQL = f"""
    SELECT station_id, {DAY_PART} AS time_of_day_numeric, {DAY_PART_NAME} AS time_of_day,
           count(*) AS n_rows, avg(aqi) AS mean_aqi
    FROM {_VALID_AQI} GROUP BY ALL"""

WEEKDAY_PATTERN_SQL = f"""
    SELECT station_id, isodow(datetime)::INT - 1 AS day_of_week, dayname(datetime) AS day_name,
           count(*) AS n_rows, avg(aqi) AS mean_aqi
    FROM {_VALID_AQI} GROUP BY ALL"""

WEEKEND_EFFECT_SQL = f"""
    SELECT station_id, avg(aqi) FILTER (isodow(datetime) <= 5) AS weekday_mean,
           avg(aqi) FILTER (isodow(datetime) > 5) AS weekend_mean, weekend_mean - weekday_mean AS difference,
           CASE WHEN difference > 1e-9 THEN 'Higher' WHEN difference <= 1e-9 THEN 'Lower' END AS direction
    FROM {_VALID_AQI} GROUP BY station_id"""

MONTHLY_PATTERN_SQL = f"""
    WITH dated AS (SELECT *, date_trunc('month', datetime)::DATE AS month_start FROM {_VALID_AQI}),
    calendar AS (
        SELECT station_id,
               unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
        FROM dated GROUP BY station_id HAVING count(*) > 30)
    SELECT *, {_is_first("DESC NULLS LAST, month_start")} AS is_highest,
           {_is_first("ASC NULLS LAST, month_start")} AS is_lowest
    FROM (
        SELECT station_id, month_start, strftime(month_start, '%B %Y') AS month_label,
               count(aqi) AS n_rows, avg(aqi) AS mean_aqi
        FROM calendar LEFT JOIN dated USING (station_id, month_start) GROUP BY ALL)"""

MONTHLY_TREND_SQL = f"""
    SELECT station_id, len(means)::INT AS n_months,
           list_avg(means[:3]) AS earlier_mean, list_avg(means[-3:]) AS recent_mean,
           CASE WHEN recent_mean > earlier_mean + 1e-9 THEN 'worsening' ELSE 'improving' END AS trend,
           100 * abs(recent_mean - earlier_mean) / nullif(earlier_mean, 0) AS change_pct
    FROM (
        SELECT station_id, list(mean_aqi ORDER BY month_start) AS means
        FROM ({MONTHLY_PATTERN_SQL}) GROUP BY station_id HAVING count(*) >= 3)"""

STATION_PROFILE_REPORT_SQL = f"""
    WITH hourly AS ({HOURLY_PATTERN_SQL})
    SELECT * FROM ({QUALITY_SCORE_SQL})
    NATURAL LEFT JOIN (
        SELECT station_id, avg(aqi) AS mean_aqi, median(aqi) AS median_aqi FROM {_VALID_AQI} GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT station_id, hour AS peak_hour FROM hourly WHERE is_peak)
    NATURAL LEFT JOIN (SELECT station_id, hour AS best_hour FROM hourly WHERE is_best)
    NATURAL LEFT JOIN (SELECT station_id, difference AS weekend_gap FROM ({WEEKEND_EFFECT_SQL}))
    NATURAL LEFT JOIN (SELECT station_id, r AS pm25_corr FROM ({AQI_CORRELATIONS_SQL}) WHERE measure = 'pm25')
    NATURAL LEFT JOIN (
        SELECT station_id, n_outliers AS aqi_outliers FROM ({OUTLIER_PROFILE_SQL}) WHERE measure = 'aqi')"""
