"""Queries on a few rows whose results were worked out by hand."""

import json
from datetime import date
from math import exp, sqrt

import pytest
from airshed.queries import cleaning, features, ingest, profiling, results
from airshed.schemas import POLLUTANTS
from airshed.sources.inputs import read_table
from tests.builders import INF, NAN, at, payload, make_reading, series, write_tables

DAY, SATURDAY = 24, 5 * 24
FEBRUARY = 31 * DAY
MARCH = 60 * DAY
APRIL = 91 * DAY


@pytest.fixture
def check(spark, tmp_path):
    """Compare some columns of a query's result, sorted by them, with the expected rows."""

    def run(query, columns: str, expected: list[tuple], **tables) -> None:
        data_dir = write_tables(tmp_path / query.__name__, **tables)
        found = (
            query(spark, data_dir)
            .select(columns.split())
            .orderBy(columns.split())
            .toArrow()
            .to_pylist()
        )
        near = [
            tuple(
                pytest.approx(x, abs=1e-9) if isinstance(x, float) else x for x in row
            )
            for row in expected
        ]
        assert [tuple(row.values()) for row in found] == near

    return run


def build_aqi_readings(
    *values: tuple[float, float], station_id: str = "a"
) -> list[dict]:
    return [make_reading(hour, station_id, aqi=aqi) for hour, aqi in values]


def build_document_row(run_id: int, body: object, hour: float = 0) -> dict:
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {"run_id": run_id, "station_id": "a", "published_at": at(hour), "body": text}


def test_the_earliest_of_tied_hours_is_the_peak_and_the_best(check):
    rows = build_aqi_readings(
        (1, 10), (2, 30), (26, 50), (3, 40), (4, 10), (5, -1), (6, NAN)
    )
    expected = [
        (1, 1, 10, False, True),
        (2, 2, 40, True, False),
        (3, 1, 40, False, False),
        (4, 1, 10, False, False),
    ]
    check(
        profiling.hourly_pattern,
        "hour n_rows mean_aqi is_peak is_best",
        expected,
        readings=rows,
    )


def test_a_part_of_the_day_ends_with_its_last_whole_hour(check):
    rows = build_aqi_readings((0, 10), (6.99, 20), (7, 30), (12.99, 50), (19, 70))
    expected = [(0, "Night", 3, 40 / 3), (1, "Morning", 2, 40), (3, "Evening", 1, 70)]
    columns = "time_of_day_numeric time_of_day n_rows mean_aqi"
    check(profiling.time_of_day_pattern, columns, expected, readings=rows + rows[:1])


def test_weekdays_and_the_weekend(check):
    rows = build_aqi_readings(
        (0, 10), (1, 20), (DAY, 60), (SATURDAY + DAY, 30), (2 * DAY, INF)
    )
    expected = [(0, "Monday", 2, 15), (1, "Tuesday", 1, 60), (6, "Sunday", 1, 30)]
    check(
        profiling.weekday_pattern,
        "day_of_week day_name n_rows mean_aqi",
        expected,
        readings=rows,
    )
    rows += build_aqi_readings(
        (0, 10), (SATURDAY, 11), station_id="b"
    ) + build_aqi_readings((0, 5), station_id="c")
    expected = [
        ("a", 30, 30, 0, "Lower"),
        ("b", 10, 11, 1, "Higher"),
        ("c", 5, None, None, None),
    ]
    columns = "station_id weekday_mean weekend_mean difference direction"
    check(profiling.weekend_effect, columns, expected, readings=rows)


def test_an_empty_month_takes_a_place_but_no_share_of_the_mean(check):
    rows = (
        build_aqi_readings((0, 20)) * 29
        + build_aqi_readings((MARCH, 60), (APRIL, 60))
        + build_aqi_readings((0, 1), (APRIL, 9), station_id="few") * 15
    )
    expected = [
        (date(2024, 1, 1), "January 2024", 29, 20, False, True),
        (date(2024, 2, 1), "February 2024", 0, None, False, False),
        (date(2024, 3, 1), "March 2024", 1, 60, True, False),
        (date(2024, 4, 1), "April 2024", 1, 60, False, False),
    ]
    columns = "month_start month_label n_rows mean_aqi is_highest is_lowest"
    check(profiling.monthly_pattern, columns, expected, readings=rows)
    columns = "n_months earlier_mean recent_mean trend change_pct"
    check(
        profiling.monthly_trend, columns, [(4, 40, 60, "worsening", 50)], readings=rows
    )


def test_categories_include_their_upper_limit(check):
    expected = [(1, "Good", 2, 40), (2, "Moderate", 1, 20)]
    expected += [(3, "Unhealthy for Sensitive", 1, 20), (6, "Hazardous", 1, 20)]
    rows = series(aqi=[-5, 50, 50.1, 150, 301, -1, None])
    check(
        profiling.category_distribution,
        "category_code category_name n_rows share_pct",
        expected,
        readings=rows,
    )


def test_a_correction_repeats_a_time_but_not_a_row(check):
    rows = (
        build_aqi_readings((0, NAN)) * 3
        + build_aqi_readings((0, 5), (1, 5))
        + build_aqi_readings((0, 5), station_id="b")
    )
    expected = [("a", 5, 3, 2), ("b", 1, 0, 0)]
    check(
        profiling.duplicate_profile,
        "station_id n_rows repeated_times repeated_rows",
        expected,
        readings=rows,
    )


def test_correlations_use_the_rows_where_both_are_valid_and_skip_constants(
    spark, tmp_path, check
):
    rows = series(
        aqi=[1, 2, 3], pm25=[2, 4, 6], pm10=[7, 9, -1], o3=[1, 3, 2], no2=[5, 1, 5]
    )
    matrix = profiling.correlation_matrix(
        spark, write_tables(tmp_path, readings=rows)
    ).collect()
    of_aqi = {
        row.measure_b: (row.n_pairs, row.r) for row in matrix if row.measure_a == "aqi"
    }
    assert len(matrix) == 55 and (of_aqi["pm10"], of_aqi["co"]) == (
        (2, pytest.approx(1)),
        (3, None),
    )
    ranked = [
        (1, "pm10", 1.0, "Strong"),
        (2, "pm25", 1.0, "Strong"),
        (3, "o3", 0.5, "Moderate"),
    ]
    expected = [
        *((*row, "positive") for row in ranked),
        (4, "no2", 0.0, "Weak", "negative"),
    ]
    check(
        profiling.aqi_correlations,
        "corr_rank measure r strength direction",
        expected,
        readings=rows,
    )
    pairs = [("aqi", "pm10", 1.0), ("aqi", "pm25", 1.0), ("o3", "no2", -sqrt(0.75))]
    pairs += [("pm10", "no2", -1.0), ("pm10", "o3", 1.0), ("pm25", "pm10", 1.0)]
    check(profiling.collinear_pairs, "measure_a measure_b r", pairs, readings=rows)


def test_the_impact_of_cleaning(check):
    rows = series(aqi=[80, 80, 80, 600, -1], pm10=[40, 40, 40, 0, 80])
    expected = [
        ("aqi_mean", 210, 80, -1300 / 21),
        ("aqi_std", 260.0, 0, -100.0),
        ("pm10_mean", 50, 40, -20),
        ("pm25_mean", 25, 25, 0),
        ("rows", 5, 3, -40),
    ]
    check(
        cleaning.cleaning_impact,
        "metric before_value after_value change_pct",
        expected,
        readings=rows,
    )


def test_a_reading_is_removed_by_the_first_range_that_it_violates(check):
    rows = series(pm25=[500, 501, NAN, 0], humidity=[100, -1, 60, 101])
    columns = "measure n_null n_below n_above n_removed"
    expected = [("humidity", 0, 1, 1, 1), ("pm25", 1, 0, 1, 2)]
    check(cleaning.range_violations, columns, expected, readings=rows * 2)


def test_the_yield_of_short_gappy_and_zero_reading_stations(check):
    rows = (
        series("gap", dew_point=[15] * 124 + [None])
        + series("off", aqi=[0])
        + series("zero", so2=[0] * 30)
    )
    expected = [
        ("gap", 126, 125, 24, 1, 100, True),
        ("off", 1, 0, 0, 0, 0, False),
        ("zero", 30, 30, 24, 6, 0, False),
    ]
    columns = "station_id stored_rows clean_rows warmup_rows incomplete_rows complete_rows enough_to_train"
    check(features.feature_yield, columns, expected, readings=rows + rows[:1])


def test_calendar_features(check):
    rows = [
        make_reading(6),
        make_reading(APRIL + SATURDAY + 18),
        make_reading(FEBRUARY + 22),
    ]
    expected = [(6, 0, 1, 1.0, 0.5, 0, 0, 0)]
    expected += [
        (18, 5, 2, -1.0, sqrt(0.75), 1, 1, 0),
        (22, 3, 1, -0.5, sqrt(0.75), 0, 0, 1),
    ]
    columns = (
        "hour day_of_week quarter hour_sin month_sin is_weekend is_rush_hour is_night"
    )
    check(features.time_features, columns, expected, readings=rows * 2)


def test_interactions_with_gaps_and_a_zero_divisor(check):
    gaps = dict.fromkeys(POLLUTANTS)
    rows = [
        make_reading(**gaps | given)
        for given in ({}, {"pm25": 3, "pm10": -1}, {"pm25": 6, "pm10": 2, "co": 4})
    ]
    expected = [
        (0, None, None, None, None, 55),
        (2, 1, sqrt(8), None, 2, 55),
        (12, 4, 2, 2, 8, 55),
    ]
    columns = (
        "pollutant_sum pollutant_mean pollutant_std pm25_pm10_ratio pm_total heat_index"
    )
    check(features.interaction_features, columns, expected, readings=rows)


def test_health_indicators_at_their_limits(check):
    rows = series(
        aqi=[-1, 0, 100, 501],
        pm25=[NAN, 50, 100, 0],
        o3=[None, 100, 101, 0],
        temperature=[0, 9, 9, 9],
    )
    expected = [
        (None, None, None, None, 0, 0),
        ("Good", None, exp(-0.5), 39.5, 0, 0),
        ("Hazardous", None, 1, 14.5, 0, 0),
        ("Moderate", 1, exp(-1), 64.5, 1, 1),
    ]
    columns = "category aqi_category visibility_index respiratory_risk ozone_warning winter_smog_risk"
    check(features.health_indicators, columns, expected, readings=rows)


def test_the_median_counts_each_reading_once_and_keeps_the_marker(check):
    rows = series(
        aqi=[NAN, 1, 2], pm25=[None, -1, 9], co=[None] * 3, humidity=[INF, 5, 5]
    )
    expected = [
        (-1, 4, 0, 60, 3, "invalid"),
        (1, -1, 0, 5, 1, "valid"),
        (2, 9, 0, 5, 1, "valid"),
    ]
    columns = "aqi pm25 co humidity total_imputed_features data_quality"
    check(ingest.impute_station_median, columns, expected, readings=rows + rows[2:] * 5)


def test_folds_are_summarised_evenly_whatever_their_size(check):
    logged = [(1, 0, 1), (1, 4, 3), (2, 5, 8), (2, NAN, 1), (None, 0, 99)]
    run = {"run_id": 1, "model_name": "m", "label_name": "aqi", "datetime": at(0)}
    names = ("prediction_id", "fold", "actual", "predicted")
    rows = [run | dict(zip(names, (n, *row))) for n, row in enumerate(logged)]
    columns = "n_folds cv_r2_mean cv_r2_std cv_rmse_mean cv_rmse_std cv_mae_mean"
    check(
        results.fold_metrics_summary,
        columns,
        [(2, 0.375, 0.375, 2, 1, 2)],
        holdout_predictions=rows + rows[:1],
    )


def test_the_preferred_name_of_r2_counts_and_ties_go_to_the_first_name_and_newest_version(
    check,
):
    versions = [
        ("aqi_a", {"r2": 0.9, "r2_score": -0.1}),
        ("aqi_b", {"R2": 0}),
        ("aqi_b", {"r2_score": NAN, "r2": 0}),
    ]
    rows = [
        {
            "entry_id": n,
            "station_id": "a",
            "model_name": name,
            "model_version": n,
            "metrics": list(scores.items()),
        }
        for n, (name, scores) in enumerate(
            [*versions, ("aqi_c", {"r2": 0}), ("aqi_d", {"rmse": 1})], 1
        )
    ]
    check(
        results.best_registered_model,
        "model_version r2 display_name",
        [(3, 0, "B")],
        model_registry=rows,
    )


def test_the_newest_readable_document_is_shown_and_all_get_a_status(check):
    models = [{"rank": 9 - n, "model_name": f"m{n}"} for n in range(4)]
    newest = {
        "timestamp": "2024-01-02T03:04",
        "model_comparison": models,
        "predictions_next_3_days": {"m": [{}, {}]},
    }
    rows = [
        build_document_row(1, {"best_model": "old"}, 5),
        *[build_document_row(2, newest, 5)] * 2,
        build_document_row(3, '{"cut": ', 9),
    ]
    expected = [(n + 1, n < 3, 9 - n, None) for n in range(4)]
    check(
        results.model_analytics,
        "entry_no is_top_three model_rank rmse",
        expected,
        result_documents=rows,
    )
    expected = [
        (1, True, "old", "N/A", 0, 0),
        (2, True, "N/A", "2024-01-02", 4, 2),
        (3, False, None, None, None, None),
    ]
    columns = "run_id readable best_model training_date models_trained forecast_entries"
    check(results.results_status, columns, expected, result_documents=rows)


def test_a_repeated_key_is_valid_json_and_a_forged_ending_is_not(check):
    # Deliberately odd bodies, made up for this test.
    repeated = '{"status":"ok","x":1,"x":2,"data":{"aqi":5,"aqi":6}}'
    forged = '{"status":"ok","data":{"aqi":8}},"end of text"] <html>'
    payloads = [payload(repeated), payload(forged)]
    check(ingest.feed_flatten, "aqi", [(6,)], feed_payloads=payloads)
    check(ingest.feed_rejects, "reason", [("malformed",)], feed_payloads=payloads)
    body = (
        '{"x":1,%s"best_model":"m","predictions_next_3_days":{"m":[{"day":1,"aqi":7}]}}'
    )
    rows = [build_document_row(1, body % ""), build_document_row(2, body % '"x":2,', 1)]
    check(results.best_model_forecast, "run_id aqi", [(2, 7)], result_documents=rows)


def test_forecasts_are_verified_against_the_corrected_daily_mean(check):
    sound = [
        (1, "2024-01-01", 56),
        (1, "2024-01-02", 72.0),
        (1, "2024-01-09", 1),
        (2, "2025-03-01", 1),
    ]
    unsound = [(4, "2024-01-01", 1), (1.5, "2024-01-01", 1), (1, "2024-02-30", 1)]
    unsound += [(1, "2024-1-1", 1), (1, "2024-01-01", "1")]
    entries = [dict(zip(("day", "date", "aqi"), entry)) for entry in sound + unsound]
    documents = [
        build_document_row(
            1, {"predictions_next_3_days": {"m": [*entries, None, 3], "other": "none"}}
        )
    ] * 2
    readings = build_aqi_readings(
        (0, 300), (0, 40), (1, 60), (2, 90), (2, 500), (DAY, 80), (425 * DAY, 50)
    )
    expected = [(1, 3, 2, -1, 7, sqrt(50), 0.5), (2, 1, 0, None, None, None, None)]
    columns = "forecast_day n_forecasts n_verified bias mae rmse category_hit_rate"
    check(
        results.forecast_verification,
        columns,
        expected,
        result_documents=documents,
        readings=readings,
    )
