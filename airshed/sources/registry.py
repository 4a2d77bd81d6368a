"""The model registry, versioned by station and model name."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from airshed.functions.times import epoch_seconds
from airshed.functions.values import finite_or_null, is_finite
from airshed.operators.frames import aggregate, top_n_per_key, with_columns
from airshed.operators.ranks import POSITION_COL
from airshed.operators.series import Series
from airshed.schemas import INPUT_SCHEMAS, STATION_KEY
from airshed.sources.keyed_table import KeyedTable
from airshed.sources.storage import Folder

NAME_PREFIX = "aqi_"
# Sentinel ``station_id`` for network-wide models.
ALL_STATIONS = "*"
# Metric names used for R squared, in order of precedence.
R2_NAMES = ("r2_score", "r2", "R2")

_MODEL_KEY = (*STATION_KEY, "model_name")


def metric(name: str) -> str:
    """Build a SQL expression for the first finite score called ``name`` in an entry's ``metrics``."""
    return f"get(filter(metrics, m -> m.metric = '{name}' AND {is_finite('m.score')}), 0).score"


def rank_entries(entries_df: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` entries by ``r2`` for each station, with their rank in ``place``.

    Ties are broken by ascending model name, then by latest version.
    """
    scored_df = with_columns(
        entries_df, {"r2": f"coalesce({', '.join(map(metric, R2_NAMES))})"}
    )
    order_by = "r2 DESC, model_name, model_version DESC, entry_id DESC"
    return top_n_per_key(
        scored_df.where("r2 IS NOT NULL"), STATION_KEY, order_by, top_n
    )


def get_best_entries(entries_df: DataFrame) -> DataFrame:
    """Return each station's top entry from :func:`rank_entries`, formatted for the dashboard."""
    display_name_expr = f"upper(replace(model_name, '{NAME_PREFIX}')) AS display_name"
    return rank_entries(entries_df, 1).selectExpr(
        *STATION_KEY,
        "entry_id",
        "model_name",
        "model_version",
        "r2",
        display_name_expr,
        "artifact_path",
    )


def _as_entries(versioned_df: DataFrame, first_id: int) -> DataFrame:
    metric_exprs = {
        "rmse": "rmse",
        "mae": finite_or_null("mae"),
        "r2_score": "r2",
        "horizon": "horizon",
        "performance_score": "performance_score",
        "rank": "model_rank",
        "timestamp": epoch_seconds("trained_at"),
    }
    metric_structs = ", ".join(
        f"struct('{name}' AS metric, double({expr}) AS score)"
        for name, expr in metric_exprs.items()
    )
    unit_expr = "IF(run_mode = 'single', 'rows', 'days')"
    return versioned_df.selectExpr(
        f"{first_id} + monotonically_increasing_id() AS entry_id",
        *_MODEL_KEY,
        "model_version",
        f"array({metric_structs}) AS metrics",
        f"printf('%s in %s-step mode, horizon in %s: %d', learner, run_mode, {unit_expr}, horizon) AS description",
        "artifact_path",
        "run_id",
        "run_mode",
    )


@dataclass(frozen=True)
class ModelRegistry:
    """The registry table stored in ``folder``. Entries record their ``run_id``, so registration is idempotent."""

    folder: Folder

    @property
    def _table(self) -> KeyedTable:
        schema = f"{INPUT_SCHEMAS['model_registry']}, run_id BIGINT, run_mode STRING"
        return KeyedTable(self.folder, ["entry_id"]).create_if_absent(schema)

    def entries(self) -> DataFrame:
        """Return all registered model versions."""
        return self._table.read()

    def adopt(self, entries_df: DataFrame) -> None:
        """Import entries unchanged from an existing ``model_registry`` table. Call this before :meth:`register`."""
        self._table.upsert(
            with_columns(
                entries_df, {"run_id": "bigint(NULL)", "run_mode": "string(NULL)"}
            )
        )

    def register(self, best_models_df: DataFrame) -> None:
        """Register each run's best model as the next version of its model name, in training order.

        ``best_models_df`` has one row per run, with the ``training_runs`` columns, the ranked model columns and
        the model's ``artifact_path``.
        """
        registered_df = self.entries()
        name_exprs = {
            "learner": "model_name",
            "model_name": f"concat('{NAME_PREFIX}', lower(model_name))",
        }
        unregistered_df = with_columns(
            best_models_df.join(registered_df, "run_id", "left_anti"), name_exprs
        )
        versioned_series = (
            Series.of(unregistered_df, _MODEL_KEY, ["trained_at", "run_id"])
            .numbered()
            .join(
                aggregate(
                    registered_df, _MODEL_KEY, {"last_version": "max(model_version)"}
                )
            )
            .with_columns(
                {"model_version": f"coalesce(last_version, 0) + {POSITION_COL} + 1"}
            )
        )
        (last_id,) = registered_df.selectExpr("coalesce(max(entry_id), 0)").first()
        self._table.upsert(_as_entries(versioned_series.rows(), last_id + 1))
