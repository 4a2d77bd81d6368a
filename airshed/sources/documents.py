"""Result documents: one nested JSON object per run and station, containing its leaderboard and forecasts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from airshed.functions.air_quality import band_name
from airshed.functions.json_text import (
    is_json_object,
    json_field,
    json_number,
    with_parsed_json,
)
from airshed.functions.values import finite_or_null, is_finite
from airshed.operators.frames import aggregate, with_columns
from airshed.schemas import FOLD_SCORES, build_columns_ddl
from airshed.sources.storage import Folder

FORECASTS_FIELD = "predictions_next_3_days"
DOCUMENT_KEY = ["run_id", "station_id"]
CONTENT_SCHEMA = (
    "timestamp STRING, "
    "model_comparison ARRAY<STRUCT<rank INT, model_name STRING, rmse DOUBLE, mae DOUBLE, r2_score DOUBLE, "
    f"performance STRING, {build_columns_ddl(FOLD_SCORES, 'DOUBLE')}>>, "
    "best_model STRING, "
    f"{FORECASTS_FIELD} MAP<STRING, ARRAY<STRUCT<day INT, date STRING, aqi DOUBLE, category STRING>>>"
)
_CONTENT_EXPR = f"from_json(body, '{CONTENT_SCHEMA}')"
_ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"
_HEADER_SCHEMA = "run_id BIGINT, station_id STRING, timestamp TIMESTAMP_NTZ"


def parse_documents(documents_df: DataFrame) -> DataFrame:
    """Parse ``body`` into a typed ``content`` struct and add a ``readable`` flag. Map key order is preserved."""
    parsed_df = with_parsed_json(documents_df, "body", "parsed")
    return with_columns(
        parsed_df,
        {"readable": is_json_object("body", "parsed"), "content": _CONTENT_EXPR},
    ).drop("parsed")


def forecast_entries(documents_df: DataFrame, num_days: int) -> DataFrame:
    """Explode distinct, readable documents into rows of station, model, day, ``forecast_date`` and ``aqi``.

    An entry is skipped unless its day is from 1 to ``num_days``, its date is valid and its AQI is a finite number.
    """
    readable_df = with_parsed_json(documents_df, "body", "parsed").where(
        is_json_object("body", "parsed")
    )
    forecast_map_expr = json_field(
        "parsed", FORECASTS_FIELD, "MAP<STRING, ARRAY<VARIANT>>"
    )
    models_df = readable_df.selectExpr(
        *DOCUMENT_KEY, f"explode({forecast_map_expr}) AS (model_name, entries)"
    )
    entries_df = models_df.selectExpr(
        *DOCUMENT_KEY, "model_name", "posexplode(entries) AS (entry_no, entry)"
    )
    date_expr = "try_variant_get(entry, '$.date', 'string')"
    field_exprs = {
        "forecast_day": json_number("entry", "day"),
        "forecast_date": f"try_cast(IF({date_expr} RLIKE '{_ISO_DATE_PATTERN}', {date_expr}, NULL) AS DATE)",
        "aqi": json_number("entry", "aqi"),
    }
    is_valid = f"array_contains(sequence(1, {num_days}), forecast_day) AND forecast_date IS NOT NULL AND {is_finite('aqi')}"
    forecasts_df = (
        with_columns(entries_df, field_exprs).drop("entry").where(is_valid).distinct()
    )
    return forecasts_df.selectExpr(
        "station_id", "model_name", "int(forecast_day)", "forecast_date", "aqi"
    )


def _nest_leaderboard(leaderboard_df: DataFrame) -> DataFrame:
    metric_cols = {
        "rmse": "rmse",
        "mae": "mae",
        "r2_score": "r2",
        **{name: name for name in FOLD_SCORES},
    }
    metrics_sql = ", ".join(
        f"{finite_or_null(column)} AS {alias}" for alias, column in metric_cols.items()
    )
    entry_expr = f"struct(model_rank AS rank, model_name, {metrics_sql}, performance)"
    return aggregate(
        leaderboard_df,
        ["run_id"],
        {"model_comparison": f"sort_array(collect_list({entry_expr}))"},
    )


def _nest_forecasts(forecasts_df: DataFrame) -> DataFrame:
    entry_expr = f"struct(forecast_day AS day, string(forecast_date) AS date, aqi, {band_name('aqi')} AS category)"
    group_cols = [*DOCUMENT_KEY, "model_rank", "model_name"]
    per_model_df = aggregate(
        forecasts_df, group_cols, {"days": f"sort_array(collect_list({entry_expr}))"}
    )
    ranked_expr = "sort_array(collect_list(struct(model_rank, struct(model_name, days) AS entry)))"
    return aggregate(
        per_model_df,
        DOCUMENT_KEY,
        {FORECASTS_FIELD: f"map_from_entries({ranked_expr}.entry)"},
    )


def compose_documents(
    runs_df: DataFrame, leaderboard_df: DataFrame, forecasts_df: DataFrame
) -> DataFrame:
    """Build one document for each row of ``runs_df`` (run, station, ``trained_at``) that has a leaderboard.

    ``forecasts_df`` has an ``aqi`` and a ``forecast_date`` per run, station, ranked model and ``forecast_day``.
    Forecasts are ordered by model rank, so falling back to the first entry selects the best model with a forecast.
    """
    joined_df = runs_df.join(_nest_forecasts(forecasts_df), DOCUMENT_KEY, "left").join(
        _nest_leaderboard(leaderboard_df), "run_id"
    )
    return joined_df.selectExpr(
        *DOCUMENT_KEY,
        "replace(string(trained_at), ' ', 'T') AS timestamp",
        "model_comparison",
        "model_comparison[0].model_name AS best_model",
        f"coalesce({FORECASTS_FIELD}, map()) AS {FORECASTS_FIELD}",
    )


def unnest_documents(documents_df: DataFrame, num_days: int) -> DataFrame:
    """Flatten each document to one row per model, with its comparison fields and ``day_<n>_aqi`` forecasts."""
    parsed_df = with_columns(documents_df, {"content": _CONTENT_EXPR})
    models_df = parsed_df.selectExpr(
        *DOCUMENT_KEY,
        "published_at",
        "content.best_model",
        "inline(content.model_comparison)",
    )
    forecasts_df = parsed_df.selectExpr(
        *DOCUMENT_KEY, f"explode(content.{FORECASTS_FIELD}) AS (model_name, entries)"
    )
    day_exprs = {
        f"day_{day}_aqi": f"get(filter(entries, e -> e.day = {day}), 0).aqi"
        for day in range(1, num_days + 1)
    }
    return models_df.join(
        with_columns(forecasts_df, day_exprs).drop("entries"),
        [*DOCUMENT_KEY, "model_name"],
        "left",
    )


@dataclass(frozen=True)
class DocumentArchive:
    """Published documents stored as JSON Lines under ``folder``. Null fields are omitted."""

    folder: Folder

    def publish(self, documents_df: DataFrame) -> None:
        """Append documents from :func:`compose_documents`, skipping run and station keys already published."""
        if self.folder.finished("edition"):
            documents_df = documents_df.join(self.read(), DOCUMENT_KEY, "left_anti")
        batch_dir = self.folder.next("edition")
        documents_df.write.json(batch_dir.path, ignoreNullFields=True)
        batch_dir.mark()

    def read(self) -> DataFrame:
        """Return all published documents with the schema of the ``result_documents`` table."""
        batch_paths = [batch_dir.path for batch_dir in self.folder.finished("edition")]
        lines_df = self.folder.spark.read.schema("body STRING").text(batch_paths)
        parsed_df = with_columns(
            lines_df, {"header": f"from_json(body, '{_HEADER_SCHEMA}')"}
        )
        return parsed_df.selectExpr(
            "header.run_id",
            "header.station_id",
            "header.timestamp AS published_at",
            "body",
        )
