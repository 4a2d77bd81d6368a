"""Query plan tests that check cleaning and its reports avoid processing unnecessary rows."""

from airshed.operators.cleaning_reports import find_low_variance
from airshed.operators.series import Series
from airshed.settings import MAX_SERIES_ROWS
from airshed.sources.keyed_table import KeyedTable
from tests.builders import NAN, frame, series


def test_long_series_filter_is_pushed_down_to_every_scan_after_upsert(
    spark, folder, configure
):
    configure(MAX_SERIES_ROWS.name, 50)
    configure("spark.sql.maxMetadataStringLength", 1000)
    df = spark.range(100).selectExpr(
        "CASE WHEN id < 96 THEN 'hot' WHEN id < 98 THEN 'cold' END AS key", "id AS step"
    )
    table = KeyedTable(folder, ["key", "step"])
    table.upsert(df)
    table.upsert(df.where("step < 10"))
    split_series = Series.of(table.read(), ["key"], ["step"])
    plan = split_series.long._jdf.queryExecution().executedPlan().toString()
    assert plan.count("EqualTo(key,hot)") == plan.count("FileScan") == 3
    assert split_series.long.count() == 96
    assert dict(split_series.short.groupBy("key").count().collect()) == {
        "cold": 2,
        None: 2,
    }


def test_variance_is_aggregated_before_unpivot(spark):
    low_variance_df = find_low_variance(
        frame(spark, series(aqi=[80, 90, 70], o3=[5, NAN, 5])), ["aqi", "o3"]
    )
    plan = low_variance_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Expand") < plan.index("Aggregate")
    assert low_variance_df.collect() == [("a", "o3", 2, 0, True)]
