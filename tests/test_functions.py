"""Boundary-value tests for scalar and aggregate SQL expressions."""

import math
from datetime import datetime

import pytest

from airshed.functions import air_quality, statistics, times, values
from airshed.operators.frames import create_literal_df
from tests.builders import INF, NAN


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a SQL expression over input values in column ``x``."""

    def evaluate_expr(expr: str, inputs: list, sql_type: str = "DOUBLE") -> list:
        df = create_literal_df(spark, [(value,) for value in inputs], f"x {sql_type}")
        return [row[0] for row in df.selectExpr(expr).collect()]

    return evaluate_expr


def test_non_finite_sentinel_and_negative_values_become_null(evaluate):
    inputs = [None, NAN, INF, -INF, -1.0, -2.0, 0.0]
    assert evaluate(values.finite_or_null("x"), inputs) == [
        None,
        None,
        None,
        None,
        -1,
        -2,
        0,
    ]
    assert evaluate(values.valid("x"), inputs) == [None, None, None, None, None, -2, 0]
    assert evaluate(values.non_negative_or_null("x"), inputs) == [
        None,
        None,
        None,
        None,
        None,
        None,
        0,
    ]


def test_parse_number_accepts_only_decimal_strings(evaluate):
    valid_cases = {"12": 12, " -1.5\r": -1.5, ".5": 0.5, "7.": 7, "+1E2": 100}
    invalid_inputs = ["", "-", "NA", "NaN", "inf", "1f", "0x1p3", "1 2", "1.2.3", "1e"]
    assert evaluate(
        values.parse_number("x"), [*valid_cases, *invalid_inputs], "STRING"
    ) == [*valid_cases.values(), *[None] * 10]


@pytest.mark.parametrize(
    "value", ["it's \\ \n %", "${a}", "", 0.1 + 0.2, -1e-300, INF, 2**60, True, None]
)
def test_sql_literals_round_trip(spark, value):
    assert spark.range(1).selectExpr(values.literal(value)).first()[0] == value


def test_aqi_category_upper_bounds_are_inclusive(evaluate):
    inputs = [None, -1.0, 0.0, 50.0, 50.1, 200.38, 300.0, 301.0, 500.0, 501.0]
    assert evaluate(air_quality.category_code("x"), inputs) == [
        0,
        0,
        1,
        1,
        2,
        5,
        5,
        6,
        6,
        6,
    ]
    assert evaluate(air_quality.category_level("x"), inputs) == [
        None,
        None,
        None,
        0,
        1,
        4,
        4,
        5,
        5,
        None,
    ]
    expected_names = [
        None,
        None,
        "Good",
        "Good",
        "Moderate",
        *["Very Unhealthy"] * 2,
        *["Hazardous"] * 3,
    ]
    assert evaluate(air_quality.category_name("x"), inputs) == expected_names


def test_dew_point_estimate_requires_positive_temperature(evaluate):
    assert evaluate(
        air_quality.estimated_dew_point("x", "60"), [25.0, 0.0, -3.0, None]
    ) == [17, -1, -1, -1]


def test_day_part_upper_bounds_are_inclusive(evaluate):
    assert evaluate(
        times.day_part_number("x"), [0, 6, 7, 12, 13, 18, 19, 23], "INT"
    ) == [0, 0, 1, 1, 2, 2, 3, 3]


def test_timestamp_conversions_ignore_session_time_zone(evaluate):
    inputs = [datetime(2024, 3, 10, 2, 30), datetime(1969, 12, 31, 23, 59, 59, 500000)]
    assert evaluate(times.epoch_seconds("x"), inputs, "TIMESTAMP_NTZ") == [
        1710037800,
        -1,
    ]
    assert evaluate(times.format_timestamp("x"), inputs, "TIMESTAMP_NTZ") == [
        "2024-03-10 02:30:00",
        "1969-12-31 23:59:59",
    ]


def test_moments_are_corrected_for_sample_size(evaluate):
    moment_fns = (
        statistics.sample_deviation,
        statistics.sample_skewness,
        statistics.sample_kurtosis,
    )
    moments_expr = f"array({', '.join(fn('x') for fn in moment_fns)})"
    assert evaluate(moments_expr, [1.0, 2.0, 4.0, 9.0, 30.0])[0] == pytest.approx(
        [12.029131, 1.899156, 3.648456]
    )
    assert evaluate(moments_expr, [0.1] * 4) == [[0, 0, 0]]
    assert evaluate(moments_expr, [1.0, 3.0]) == [[math.sqrt(2), None, None]]


def test_correlation_with_a_constant_is_null(evaluate):
    correlations_expr = (
        f"array({statistics.pearson('x', '0.1D')}, {statistics.pearson('x', '-3 * x')})"
    )
    assert evaluate(correlations_expr, [1.0, 2.0, None, 4.0]) == [
        [None, pytest.approx(-1)]
    ]
