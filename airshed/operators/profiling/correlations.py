"""Pairwise correlations between measures at each station."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airshed.functions.statistics import pearson
from airshed.functions.values import (
    array_literal,
    round_for_comparison,
    label_by_thresholds,
    valid,
)
from airshed.operators.frames import aggregate, get_available_columns
from airshed.schemas import MEASURES, STATION_KEY

CORRELATED_MEASURES = tuple(measure for measure in MEASURES if measure != "dew_point")
# A label applies when the absolute correlation exceeds its threshold.
STRENGTH_THRESHOLDS = ((0.7, "Strong"), (0.4, "Moderate"))
COLLINEARITY_THRESHOLD = 0.85


def correlate_measures(
    readings: DataFrame,
    measures: Sequence[str] = CORRELATED_MEASURES,
    leading: int | None = None,
) -> DataFrame:
    """Compute the Pearson correlation per station and measure pair, using rows where both are valid.

    ``leading`` restricts ``measure_a`` to the first ``leading`` measures.

    Values are paired and partially aggregated in the same stage as the scan, so only a few partial
    aggregates per station and pair are shuffled.
    """
    measures = get_available_columns(measures, readings.columns)
    values_df = readings.selectExpr(
        *STATION_KEY, f"array({', '.join(map(valid, measures))}) AS row_values"
    )
    exploded_df = values_df.selectExpr(
        "*", f"posexplode(slice(row_values, 1, {leading or len(measures)})) AS (a, x)"
    )
    remaining_values = f"slice(row_values, a + 2, {len(measures)})"
    pairs_df = exploded_df.selectExpr(
        *STATION_KEY, "a", "x", f"posexplode({remaining_values}) AS (distance, y)"
    )
    agg_exprs = {"n_pairs": "count(x, y)", "r": pearson("x", "y")}
    return aggregate(pairs_df, [*STATION_KEY, "a", "distance"], agg_exprs).selectExpr(
        *STATION_KEY,
        f"{array_literal(measures)}[a] AS measure_a",
        f"{array_literal(measures)}[a + 1 + distance] AS measure_b",
        *agg_exprs,
    )


def rank_aqi_correlations(correlations: DataFrame) -> DataFrame:
    """Rank measures from :func:`correlate_measures` by correlation with AQI, labelling strength and direction."""
    r = round_for_comparison("r")
    return correlations.where("measure_a = 'aqi' AND r IS NOT NULL").selectExpr(
        *STATION_KEY,
        "measure_b AS measure",
        "r",
        f"row_number() OVER (PARTITION BY station_id ORDER BY {r} DESC, measure_b) AS corr_rank",
        f"{label_by_thresholds(f'abs({r})', '>', STRENGTH_THRESHOLDS, 'Weak')} AS strength",
        f"IF({r} > 0, 'positive', 'negative') AS direction",
    )


def find_collinear_pairs(
    correlations: DataFrame, threshold: float = COLLINEARITY_THRESHOLD
) -> DataFrame:
    """Return the pairs from :func:`correlate_measures` whose absolute correlation exceeds ``threshold``.

    A model needs only one measure from each pair.
    """
    return correlations.where(f"abs({round_for_comparison('r')}) > {threshold}")
