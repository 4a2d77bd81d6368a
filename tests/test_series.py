"""Series operations match a single pass over each key, whether or not the key fits in one task."""

import numpy as np
import pandas as pd
import pytest

from airshed.operators import skew
from airshed.operators.frames import create_literal_df
from airshed.operators.ranks import LENGTH_COL, POSITION_COL, Quantiles, exact_quantiles
from airshed.operators.series import Series, join_stations, lag, lead
from airshed.settings import MAX_SERIES_ROWS
from tests.comparison import assert_same_rows

SERIES_SIZES = {"hot": 900, "at the limit": 80, "just over": 81, "single": 1}


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    rng = np.random.default_rng(1)
    keys = np.repeat(list(SERIES_SIZES), list(SERIES_SIZES.values()))
    values = np.where(
        rng.random(len(keys)) < 0.2, np.nan, rng.normal(1000, 3, len(keys)).round(1)
    )
    values[100:140] = np.nan
    return pd.DataFrame({"key": keys, "step": np.arange(len(keys)), "x": values})


@pytest.fixture(scope="module")
def rows(spark, table, tmp_path_factory):
    path = tmp_path_factory.mktemp("series") / "rows.parquet"
    table.sample(frac=1, random_state=2).to_parquet(path, index=False)
    return spark.read.parquet(str(path))


@pytest.fixture
def series(rows, configure) -> Series:
    configure(MAX_SERIES_ROWS.name, 80)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    return Series.of(rows, ["key"], ["step"])


def collect_sorted_by_step(series: Series) -> pd.DataFrame:
    return series.rows().toArrow().to_pandas().sort_values("step", ignore_index=True)


def test_only_keys_over_row_limit_are_classified_as_long(series):
    assert dict(series.long.groupBy("key").count().collect()) == {
        "hot": 900,
        "just over": 81,
    }
    assert series.short.count() == 81


def test_windows_span_blocks_and_long_series_are_split_across_tasks(series, table):
    windowed = series.with_windows({"back": lag("x", 25), "ahead": lead("x", 3)})
    actual = collect_sorted_by_step(
        windowed.with_columns({"task": "spark_partition_id()"})
    )
    np.testing.assert_array_equal(actual.back, table.groupby("key").x.shift(25))
    np.testing.assert_array_equal(actual.ahead, table.groupby("key").x.shift(-3))
    assert (
        actual[actual.key == "hot"].task.value_counts().max() < SERIES_SIZES["hot"] / 3
    )


def test_rows_are_renumbered_after_filter(series, table):
    filtered = (
        series.with_windows({"back": lag("x", 1)})
        .where("back IS NOT NULL")
        .with_windows({"next": lead("step", 1)})
    )
    actual = collect_sorted_by_step(
        filtered.with_columns({"place": POSITION_COL, "length": LENGTH_COL})
    )
    expected = table[table.groupby("key").x.shift().notna()].groupby("key").step
    np.testing.assert_array_equal(actual.place, expected.cumcount())
    np.testing.assert_array_equal(actual.length, expected.transform("size"))
    np.testing.assert_array_equal(actual.next, expected.shift(-1))


def test_running_totals_continue_across_slices(series, table):
    actual = collect_sorted_by_step(
        series.with_running_total("seen", "IF(x IS NULL, 0, 1)")
    )
    np.testing.assert_array_equal(
        actual.seen, table.x.notna().groupby(table.key).cumsum()
    )


@pytest.mark.parametrize("max_values", [5, 1000])
def test_exact_quantiles_interpolate_for_any_group_size(
    rows, table, configure, max_values
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    probabilities = [0.0, 0.05, 0.5, 0.951, 1.0]
    quantile_specs = {
        "of_x": Quantiles("x", probabilities),
        "of_step": Quantiles("step", [0.25]),
    }
    actual = exact_quantiles(rows, ["key"], quantile_specs, max_values).collect()
    assert {row.key for row in actual} == set(SERIES_SIZES)
    for row in actual:
        group = table[table.key == row.key]
        assert row.of_x == pytest.approx(
            group.x.quantile(probabilities).tolist(), rel=1e-12
        )
        assert row.of_step == [group.step.quantile(0.25)]


def test_aggregates_of_many_long_series_are_joined_without_broadcast(
    series, table, configure, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 1)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    with_mean = (
        Series.of(series.rows(), ["key"], ["step"])
        .settled()
        .with_aggregates({"mean": "avg(x)"})
    )
    assert (
        "Broadcast"
        not in with_mean.long._jdf.queryExecution().executedPlan().toString()
    )
    np.testing.assert_allclose(
        collect_sorted_by_step(with_mean)["mean"],
        table.groupby("key").x.transform("mean"),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_stations_matches_plain_join_when_lookup_is_not_broadcastable(
    spark, rows, configure, monkeypatch, how
):
    configure(MAX_SERIES_ROWS.name, 80)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 10)
    readings_df = rows.selectExpr("key AS station_id", "step AS reading_id")
    lookup_df = create_literal_df(
        spark,
        [("hot", 1), ("single", 2), ("unknown", 3)],
        "station_id STRING, code INT",
    )
    assert not skew.is_broadcastable(lookup_df)
    assert_same_rows(
        join_stations(readings_df, lookup_df, how),
        readings_df.join(lookup_df, "station_id", how),
    )
