"""DuckDB reference SQL for the post-training queries."""

from airshed.queries.shared_sql import (
    NOW,
    PLAUSIBLE_READINGS,
    SERIES_WINDOW,
    STATION_WINDOW,
    calendar_features,
    category,
    expand_template,
    latest_records_sql,
)
from airshed.schemas import FOLD_SCORES, POLLUTANTS, WEATHER

_SCORES = f"""(
    SELECT DISTINCT * REPLACE ({expand_template("CASE WHEN isfinite(@) THEN @ END AS @", ("rmse", "mae", "r2", *FOLD_SCORES))})
    FROM model_scores)"""

_FOLD_METRICS = """(
    SELECT run_id, model_name, fold, count(*) AS n_labels, sum(n)::BIGINT AS n_predictions,
           sqrt(avg(mse)) AS rmse, avg(mae) AS mae, avg(r2) AS r2
    FROM (
        SELECT run_id, model_name, fold, count(*) AS n, avg((actual - predicted) ** 2) AS mse,
               avg(abs(actual - predicted)) AS mae,
               CASE WHEN count(DISTINCT actual) = 1 THEN (mse = 0)::INT ELSE 1 - mse / var_pop(actual) END AS r2
        FROM (SELECT DISTINCT * FROM holdout_predictions WHERE isfinite(actual) AND isfinite(predicted))
        GROUP BY run_id, model_name, fold, label_name)
    GROUP BY run_id, model_name, fold)"""

REGRESSION_METRICS_SQL = (
    f"SELECT * EXCLUDE (fold) FROM {_FOLD_METRICS} WHERE fold IS NULL"
)

FOLD_METRICS_SUMMARY_SQL = f"""
    SELECT run_id, model_name, count(*) AS n_folds,
           {expand_template("avg(@) AS cv_@_mean, stddev_pop(@) AS cv_@_std", ("r2", "rmse", "mae"))}
    FROM {_FOLD_METRICS} WHERE fold IS NOT NULL GROUP BY run_id, model_name"""

MODEL_RANKING_SQL = f"""
    SELECT run_id, model_name, 0.6 * r2 + 0.4 * (1 - rmse / 100) AS performance_score,
           (row_number() OVER (PARTITION BY run_id ORDER BY round(performance_score, 9) DESC, model_name))::INT
               AS model_rank,
           CASE WHEN r2 > 0.8 THEN 'EXCELLENT' WHEN r2 > 0.7 THEN 'GOOD' WHEN r2 > 0.6 THEN 'WORST'
                WHEN r2 > 0.5 THEN 'POOR' ELSE 'INADEQUATE' END AS grade,
           r2 > 0.5 AS meets_target
    FROM {_SCORES} WHERE r2 IS NOT NULL AND rmse IS NOT NULL"""

LEADERBOARD_SQL = f"""
    SELECT run_id, model_name,
           (row_number() OVER (PARTITION BY run_id ORDER BY r2 DESC, model_name))::INT AS model_rank,
           CASE WHEN r2 > 0.9 THEN 'Excellent' WHEN r2 > 0.7 THEN 'Good' ELSE 'Worst' END AS performance,
           r2, rmse, mae
    FROM {_SCORES} WHERE r2 IS NOT NULL"""

RESULTS_EXPORT_SQL = f"""
    SELECT run_id, model_name, station_id, trained_at AS generated_at, model_rank, performance,
           arg_min(model_name, model_rank) OVER (PARTITION BY run_id) AS best_model,
           s.rmse, s.mae, s.r2 AS r2_score, {expand_template("@", FOLD_SCORES)},
           {expand_template("CASE WHEN isfinite(day_outputs[@]) THEN day_outputs[@] END AS day_@_aqi", (1, 2, 3))}
    FROM ({LEADERBOARD_SQL}) JOIN {_SCORES} s USING (run_id, model_name) JOIN training_runs USING (run_id)"""

MODEL_REGISTER_SQL = f"""
    WITH winners AS (
        SELECT *, 'aqi_' || lower(model_name) AS registered_name
        FROM ({MODEL_RANKING_SQL}) JOIN {_SCORES} USING (run_id, model_name) JOIN training_runs USING (run_id)
        WHERE model_rank = 1)
    SELECT run_id, station_id, registered_name,
           row_number() OVER (PARTITION BY station_id, registered_name ORDER BY trained_at, run_id) + (
               SELECT coalesce(max(model_version), 0) FROM model_registry known
               WHERE known.station_id = winners.station_id AND known.model_name = registered_name
           ) AS model_version,
           rmse, mae, r2 AS r2_score, performance_score, run_mode, horizon
    FROM winners"""

_FIRST_SCORE = "[m.score FOR m IN metrics IF m.metric = '@' AND isfinite(m.score)][1]"

BEST_REGISTERED_MODEL_SQL = f"""
    SELECT station_id, entry_id, model_name, model_version, r2,
           upper(replace(model_name, 'aqi_', '')) AS display_name, artifact_path
    FROM (SELECT *, coalesce({expand_template(_FIRST_SCORE, ("r2_score", "r2", "R2"))}) AS r2 FROM model_registry)
    WHERE r2 IS NOT NULL
    QUALIFY row_number() OVER ({STATION_WINDOW} ORDER BY r2 DESC, model_name, model_version DESC, entry_id DESC) = 1"""

_FORECASTS = "'$.predictions_next_3_days'"
_DOCUMENTS = """(
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
    FROM result_documents)"""
_CURRENT_DOCUMENTS = f"""(
    FROM {_DOCUMENTS} WHERE doc IS NOT NULL
    QUALIFY row_number() OVER ({STATION_WINDOW} ORDER BY published_at DESC, run_id DESC) = 1)"""

RESULTS_STATUS_SQL = f"""
    SELECT run_id, station_id, doc IS NOT NULL AS readable,
           CASE WHEN readable THEN coalesce(doc ->> 'best_model', 'N/A') END AS best_model,
           CASE WHEN readable THEN coalesce(left(doc ->> 'timestamp', 10), 'N/A') END AS training_date,
           CASE WHEN readable THEN len(json_extract(doc, '$.model_comparison[*]'))::INT END AS models_trained,
           CASE WHEN readable THEN len(json_extract(doc, '$.predictions_next_3_days.*[*]'))::INT END
               AS forecast_entries
    FROM {_DOCUMENTS}"""

BEST_MODEL_FORECAST_SQL = f"""
    WITH chosen AS (
        SELECT *, json_keys(doc, {_FORECASTS}) AS names,
               list_position(names, doc ->> 'best_model') AS best_place,
               json_extract(doc, '$.predictions_next_3_days.*')[coalesce(best_place, 1)] AS days
        FROM {_CURRENT_DOCUMENTS})
    SELECT station_id, entry_no::INT AS entry_no, run_id, names[coalesce(best_place, 1)] AS model_name,
           best_place IS NULL AS is_fallback, (entry ->> 'day')::INT AS forecast_day,
           entry ->> 'date' AS forecast_date, (entry ->> 'aqi')::DOUBLE AS aqi, {category("aqi")} AS category
    FROM chosen, unnest(json_extract(days, '$[*]')) WITH ORDINALITY entries(entry, entry_no)"""

MODEL_ANALYTICS_SQL = f"""
    SELECT station_id, entry_no::INT AS entry_no, run_id, entry_no <= 3 AS is_top_three,
           (entry ->> 'rank')::INT AS model_rank, {expand_template("entry ->> '@' AS @", ("model_name", "performance"))},
           {expand_template("(entry ->> '@')::DOUBLE AS @", ("rmse", "mae", "r2_score", *FOLD_SCORES))}
    FROM {_CURRENT_DOCUMENTS},
         unnest(json_extract(doc, '$.model_comparison[*]')) WITH ORDINALITY entries(entry, entry_no)"""

_TRENDS = f"""(
    SELECT *, CASE WHEN row_number() OVER s >= 24 THEN 24 WHEN row_number() OVER s >= 3 THEN 3 ELSE 0 END
                  AS n_used,
           coalesce((aqi - lag(aqi, 23) OVER s) / 23, (aqi - lag(aqi, 2) OVER s) / 2, 0) AS trend,
           coalesce(lead(datetime) OVER s, 'infinity') AS holds_until
    FROM {PLAUSIBLE_READINGS} WINDOW s AS ({SERIES_WINDOW}))"""
_LATEST_TRENDS = f"(FROM {_TRENDS} WHERE datetime <= {NOW} AND {NOW} < holds_until)"
_DAILY_ADJUSTMENT = "CASE WHEN abs(trend) > 0.1 THEN 7.2 * trend ELSE 0 END"

RECENT_TREND_SQL = f"""
    SELECT station_id, datetime AS latest_time, aqi AS latest_aqi, n_used, trend,
           {_DAILY_ADJUSTMENT} AS daily_adjustment
    FROM {_LATEST_TRENDS}"""

FORECAST_INPUTS_SQL = f"""
    SELECT station_id, forecast_day, reading_id, {NOW} + to_days(forecast_day) AS target_time,
           {expand_template("nullif(@, -1) * 0.95 ** (forecast_day - 1) AS @", POLLUTANTS)},
           {expand_template("nullif(@, -1) AS @", WEATHER)},
           {calendar_features("CASE WHEN forecast_day = 1 THEN datetime ELSE target_time END")}
    FROM (SELECT *, unnest([1, 2, 3]) AS forecast_day FROM {_LATEST_TRENDS})"""

TREND_ADJUSTED_FORECAST_SQL = f"""
    WITH runs AS (
        SELECT r.*, coalesce(trend, 0) AS trend
        FROM training_runs r LEFT JOIN {_TRENDS} t
          ON r.station_id = t.station_id AND datetime <= trained_at AND trained_at < holds_until
        WHERE run_mode = 'single')
    SELECT run_id, model_name, forecast_day, station_id, trained_at::DATE + forecast_day AS forecast_date, trend,
           round(greatest(day_outputs[forecast_day] + {_DAILY_ADJUSTMENT} * (forecast_day - 1), 0), 6) AS aqi,
           {category("aqi")} AS category
    FROM (SELECT *, unnest([1, 2, 3]) AS forecast_day FROM {_SCORES}) JOIN runs USING (run_id)
    WHERE isfinite(day_outputs[forecast_day])"""

FORECAST_VERIFICATION_SQL = f"""
    WITH lists AS (
        SELECT station_id, unnest(json_keys(doc, {_FORECASTS})) AS model_name,
               unnest(json_extract(doc, '$.predictions_next_3_days.*')) AS days
        FROM {_DOCUMENTS}),
    forecasts AS (
        SELECT station_id, model_name, try_cast(entry ->> 'day' AS DOUBLE) AS day,
               try_cast(entry ->> 'date' AS DATE) AS date, try_cast(entry ->> 'aqi' AS DOUBLE) AS aqi
        FROM lists, unnest(json_extract(days, '$[*]')) entries(entry)
        WHERE {expand_template("json_type(entry, '$.@') IN ('BIGINT', 'UBIGINT', 'DOUBLE')", ("day", "aqi"), " AND ")}
          AND day IN (1, 2, 3) AND date::VARCHAR = (entry ->> 'date') AND isfinite(aqi)),
    observed AS (
        SELECT station_id, datetime::DATE AS date, avg(aqi) AS actual FROM {latest_records_sql("readings", "reading_id")}
        WHERE aqi > 0 AND aqi < 500 AND datetime < {NOW} GROUP BY ALL)
    SELECT station_id, model_name, day::INT AS forecast_day, count(*) AS n_forecasts, count(actual) AS n_verified,
           avg(aqi - actual) AS bias, avg(abs(aqi - actual)) AS mae, sqrt(avg((aqi - actual) ** 2)) AS rmse,
           avg(({category("aqi")} = {category("actual")})::INT) AS category_hit_rate
    FROM forecasts LEFT JOIN observed USING (station_id, date) GROUP BY ALL"""
