"""Tests for the cost of reading a table after repeated upserts."""

from airshed.sources.keyed_table import KeyedTable
from airshed.streaming import readings
from tests.builders import get_column_values, frame, make_reading


def test_latest_commit_rows_bypass_join(spark, folder, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    table = KeyedTable(folder, ["id"])
    for version, n_rows in enumerate((4, 3, 2)):
        table.upsert(spark.range(n_rows).selectExpr("id", f"{version} AS version"))
    assert get_column_values(table.read(), "version", ["id"]) == [2, 2, 1, 0]
    plan = table.read()._jdf.queryExecution().optimizedPlan()
    assert (
        plan.nodeName() == "Union" and "Join" not in plan.children().last().toString()
    )


def test_latest_readings_per_month_ignore_duplicates(spark):
    rows = [make_reading(hour, aqi=hour) for hour in (*range(30), 1000)]
    assert get_column_values(
        readings._get_latest_readings_per_month(frame(spark, rows + rows[20:])), "aqi"
    ) == [*range(6, 30), 1000]
