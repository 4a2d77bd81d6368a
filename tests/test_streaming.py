"""Tests for streaming queries restarted from checkpoints as late and duplicate rows arrive."""

import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airshed.queries.ingest_sql import FEED_FLATTEN_SQL
from airshed.queries.streams import stream_next_aqi
from airshed.sources.inputs import table_path
from airshed.sources.keyed_table import KeyedTable
from airshed.streaming import feed, readings
from airshed.streaming.runner import StreamConfig, replay_as_stream, read_file_stream
from tests.builders import (
    build_arrow_table,
    get_column_values,
    only,
    payload,
    make_reading,
    build_api_response,
    series,
    write_tables,
)
from tests.comparison import r_squared, run_sql


@pytest.fixture
def land(spark, workspace, tmp_path):
    """Write any given rows to one landing file, then run the stream from its checkpoint until it catches up."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_process(start_stream, table_name: str, rows: list[dict]) -> None:
        if rows:
            pq.write_table(
                build_arrow_table(rows, table_name),
                landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
            )
        stream_config = StreamConfig(str(tmp_path / "progress"))
        start_stream(
            read_file_stream(spark, table_name, str(landing_dir)),
            workspace,
            stream_config,
        ).awaitTermination()

    return write_and_process


def test_stored_table_is_replayed_in_multiple_batches(spark, small_tables, tmp_path):
    batch_sizes = []
    stream_df = replay_as_stream(
        spark, "readings", table_path(small_tables, "readings")
    )
    StreamConfig(str(tmp_path)).start(
        stream_df, lambda df: batch_sizes.append(df.count())
    ).awaitTermination()
    assert (
        len(batch_sizes) == 3
        and sum(batch_sizes)
        == pq.read_metadata(table_path(small_tables, "readings")).num_rows
    )


def test_multi_file_table_is_replayed_in_place(spark, small_tables, tmp_path):
    (source_dir := tmp_path / "table").mkdir()
    for file_index in range(6):
        shutil.copy(
            Path(table_path(small_tables, "stations")),
            source_dir / f"{file_index}.parquet",
        )
    batch_sizes = []
    stream_df = replay_as_stream(spark, "stations", str(source_dir))
    StreamConfig(str(tmp_path / "progress")).start(
        stream_df, lambda df: batch_sizes.append(df.count())
    ).awaitTermination()
    assert batch_sizes == [32] * 3


def test_late_first_attempt_does_not_overwrite_retry(land, workspace):
    first_attempt = payload(build_api_response(1))
    retry = payload(build_api_response(2))
    land(feed.keep_feature_table, "feed_payloads", [retry])
    land(
        feed.keep_feature_table,
        "feed_payloads",
        [first_attempt, payload(build_api_response(3), hour=-9000)],
    )
    assert get_column_values(workspace.features.read(), "aqi") == [3, 2]


def test_daily_counts_deduplicate_payloads_across_batches(land, workspace):
    valid_payload = payload(build_api_response(), 1)
    failed_payload = payload(None, 2)
    land(
        feed.keep_daily_counts,
        "feed_payloads",
        [valid_payload, failed_payload, payload(None, 24)],
    )
    land(
        feed.keep_daily_counts,
        "feed_payloads",
        [valid_payload, failed_payload, payload(build_api_response(), 0)],
    )
    counts_df = feed.daily_counts_table(workspace).read().orderBy("poll_date")
    assert counts_df.selectExpr(
        "collected", "failed", "hour(last_collected_at)"
    ).collect() == [(2, 1, 1), (0, 1, None)]


def test_batch_retry_after_post_write_failure_is_idempotent(
    land, workspace, monkeypatch
):
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, df):
        original_upsert(table, df)
        raise OSError("stopped")

    land(readings.keep_readiness, "readings", series(aqi=[10, -1]))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        land(readings.keep_readiness, "readings", [make_reading(aqi=40)] * 2)
    land(readings.keep_readiness, "readings", [])
    status = only(readings.readiness_table(workspace).read())
    assert (status["n_rows"], status["valid_rows"], status["mean_aqi"]) == (4, 3, 30)


def test_late_reading_updates_only_rows_whose_windows_include_it(land, workspace):
    rows = series(aqi=range(100))
    land(readings.keep_series_features, "readings", rows[:40] + rows[41:])
    land(readings.keep_series_features, "readings", [rows[40]])
    table = readings.series_features_table(workspace)
    assert get_column_values(table.read(), "aqi_lag_24") == [None] * 24 + list(
        range(76)
    )
    assert table.writes().count() == 99 + 25


def test_station_is_deleted_when_new_readings_leave_no_complete_rows(land, workspace):
    land(
        readings.keep_conditions,
        "readings",
        [*series("a", aqi=[80] * 25), *series("b", aqi=[80] * 25)],
    )
    assert readings.conditions_table(workspace).read().count() == 2
    land(
        readings.keep_conditions,
        "readings",
        series("a", aqi=[300] * 100, dew_point=[None] * 100),
    )
    assert only(readings.conditions_table(workspace).read())["station_id"] == "b"


def test_reading_history_is_deduplicated_and_read_without_join(land, workspace):
    rows = series(aqi=[80] * 26)
    land(readings.keep_conditions, "readings", rows[:20])
    land(readings.keep_conditions, "readings", rows[10:])
    history_df = KeyedTable(
        workspace.live / "reading_history", ["reading_id"], write_once=True
    ).read()
    assert (
        history_df.count() == 26
        and "Join" not in history_df._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        only(readings.conditions_table(workspace).read())["reading_id"]
        == rows[-1]["reading_id"]
    )


def test_feed_predictions_track_next_reported_aqi(spark, medium_tables):
    scored_pdf = stream_next_aqi(spark, medium_tables).toArrow().to_pandas()
    assert sorted(scored_pdf.payload_id) == sorted(
        run_sql(FEED_FLATTEN_SQL, medium_tables)["payload_id"].to_pylist()
    )
    assert scored_pdf.prediction.between(0, 500).all()
    in_range_pdf = scored_pdf[scored_pdf.aqi.between(0, 500, "neither")].sort_values(
        ["datetime", "payload_id"]
    )
    next_aqi = in_range_pdf.groupby("station_id").aqi.shift(-1).dropna()
    assert r_squared(next_aqi, in_range_pdf.prediction[next_aqi.index]) > 0.7


def test_feed_predictions_fall_back_to_pm25_without_training_data(spark, tmp_path):
    bodies = [
        build_api_response(pm25=12),
        build_api_response(pm25=45.4),
        build_api_response(pm25=900),
        build_api_response(),
        "<html>",
    ]
    scored_df = stream_next_aqi(
        spark, write_tables(tmp_path, feed_payloads=map(payload, bodies))
    )
    assert get_column_values(scored_df, "prediction", ["payload_id"]) == pytest.approx(
        [50, 125, 500, 0]
    )


def test_window_lookback_crosses_month_boundaries(land, workspace):
    rows = [make_reading(96 * step, aqi=step) for step in range(40)]
    for batch in (rows[:10] + rows[11:38], [rows[10]], rows[38:]):
        land(readings.keep_series_features, "readings", batch)
    assert get_column_values(
        readings.series_features_table(workspace).read(), "aqi_lag_24"
    ) == [None] * 24 + list(range(16))


@pytest.mark.parametrize(
    ("stream", "table"),
    [
        (readings.keep_series_features, "readings"),
        (readings.keep_conditions, "readings"),
        (feed.keep_feature_table, "feed_payloads"),
        (feed.keep_daily_counts, "feed_payloads"),
    ],
)
def test_single_station_batch_prunes_partitions_in_every_scan(
    land, monkeypatch, stream, table
):
    def make_row(hour: int, station_id: str) -> dict:
        return make_reading(hour, station_id) | payload(
            build_api_response(), hour, station_id
        )

    land(stream, table, [make_row(0, "a"), make_row(0, "b")])
    land(stream, table, [make_row(2000, "a"), make_row(4000, "b")])
    original_read = KeyedTable.read
    filter_prefixes = []

    def read_and_record_filters(*args):
        df = original_read(*args)
        filter_prefixes.extend(
            re.findall(
                r"PartitionFilters: \[(.)",
                df._jdf.queryExecution().executedPlan().toString(),
            )
        )
        return df

    monkeypatch.setattr(KeyedTable, "read", read_and_record_filters)
    land(stream, table, [make_row(2001, "a")])
    assert len(filter_prefixes) >= 2 and "]" not in filter_prefixes
