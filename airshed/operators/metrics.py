"""Regression metrics computed from ``actual`` and ``predicted`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airshed.functions.statistics import is_non_constant
from airshed.functions.values import is_finite
from airshed.operators.frames import aggregate


def error_metric_exprs(actual: str, predicted: str) -> dict[str, str]:
    """Return aggregate expressions for ``mse``, ``mae`` and ``r2``.

    If ``actual`` is constant, ``r2`` is 1 for perfect predictions and 0 otherwise.
    """
    error = f"({predicted} - {actual})"
    mse = f"avg({error} * {error})"
    raw_r2 = f"1 - try_divide({mse}, var_pop({actual}))"
    r2 = f"CASE WHEN {is_non_constant(actual)} THEN {raw_r2} WHEN max(abs({error})) > 0 THEN 0 ELSE 1 END"
    return {
        "mse": mse,
        "mae": f"avg(abs({error}))",
        "r2": f"IF(count({error}) > 0, {r2}, NULL)",
    }


def score_labels(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute error metrics by ``keys`` and ``label_name``, using only rows where both values are finite."""
    finite_df = predictions.where(f"{is_finite('actual')} AND {is_finite('predicted')}")
    agg_exprs = {
        "n_predictions": "count(*)",
        **error_metric_exprs("actual", "predicted"),
    }
    return aggregate(finite_df, [*keys, "label_name"], agg_exprs)


def average_label_scores(label_scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Macro-average the output of :func:`score_labels` across labels. RMSE is the square root of the mean MSE."""
    return aggregate(
        label_scores,
        keys,
        {
            "n_labels": "count(*)",
            "n_predictions": "sum(n_predictions)",
            "rmse": "sqrt(avg(mse))",
            "mae": "avg(mae)",
            "r2": "avg(r2)",
        },
    )


def score_predictions(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``rmse``, ``mae`` and ``r2`` by ``keys``, across one or more labels."""
    return average_label_scores(score_labels(predictions, keys), keys)


def summarise_folds(fold_scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each metric's mean and population standard deviation across folds, grouped by ``keys``."""
    agg_exprs = {
        f"cv_{metric}_{suffix}": f"{function}({metric})"
        for metric in ("r2", "rmse", "mae")
        for suffix, function in (("mean", "avg"), ("std", "stddev_pop"))
    }
    return aggregate(fold_scores, keys, {"n_folds": "count(*)", **agg_exprs})
