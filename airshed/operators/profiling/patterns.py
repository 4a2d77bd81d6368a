"""Mean AQI by hour, weekday and month. All reports derive from :func:`aqi_means`; coarser ones roll up finer ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from airshed.functions.air_quality import category_code
from airshed.functions.times import (
    SATURDAY,
    day_name,
    day_part_name,
    day_part_number,
    month_start,
)
from airshed.functions.values import (
    FLOAT_TOLERANCE,
    round_for_comparison,
    label_by_thresholds,
    is_valid,
    percent,
)
from airshed.operators.frames import aggregate, with_columns
from airshed.schemas import STATION_KEY

MONTHLY_ROW_THRESHOLD = 30
TREND_MONTHS = 3
AQI_GROUPING_EXPRS = {
    "hour": "hour(datetime)",
    "day_of_week": "weekday(datetime)",
    "month": month_start("datetime"),
    "category_code": category_code("aqi"),
}

_STATION_WINDOW = "PARTITION BY station_id"


def aqi_means(
    readings: DataFrame, classes: Sequence[str] = tuple(AQI_GROUPING_EXPRS)
) -> DataFrame:
    """Compute the count and mean of valid AQI values by station and each dimension in ``classes``, in one scan.

    Each dimension is a separate grouping set, so a row has one dimension populated and the others null.
    """
    valid_df = with_columns(
        readings.where(is_valid("aqi")),
        {name: AQI_GROUPING_EXPRS[name] for name in classes},
    )
    grouped = valid_df.groupingSets(
        [[*STATION_KEY, name] for name in classes], *STATION_KEY, *classes
    )
    return grouped.agg(count("*").alias("n_rows"), avg("aqi").alias("mean_aqi"))


def _select_means_by(means: DataFrame, dimension: str) -> DataFrame:
    return means.where(f"{dimension} IS NOT NULL").select(
        *STATION_KEY, dimension, "n_rows", "mean_aqi"
    )


def _weighted_mean_expr(condition: str = "true") -> str:
    return f"sum(mean_aqi * n_rows) FILTER (WHERE {condition}) / sum(n_rows) FILTER (WHERE {condition})"


def _is_extreme_expr(direction: str, period_column: str) -> str:
    order_by = (
        f"{round_for_comparison('mean_aqi')} {direction} NULLS LAST, {period_column}"
    )
    return f"row_number() OVER ({_STATION_WINDOW} ORDER BY {order_by}) = 1"


def summarise_by_hour(means: DataFrame) -> DataFrame:
    """Return mean AQI by hour of day, flagging each station's highest and lowest. Ties go to the earliest hour."""
    flag_exprs = {
        "is_peak": _is_extreme_expr("DESC", "hour"),
        "is_best": _is_extreme_expr("ASC", "hour"),
    }
    return with_columns(_select_means_by(means, "hour"), flag_exprs)


def summarise_by_time_of_day(hourly_means: DataFrame) -> DataFrame:
    """Roll up the output of :func:`summarise_by_hour` to night, morning, afternoon and evening."""
    day_part = day_part_number("hour")
    bucketed_df = with_columns(
        hourly_means,
        {"time_of_day_numeric": day_part, "time_of_day": day_part_name(day_part)},
    )
    keys = [*STATION_KEY, "time_of_day_numeric", "time_of_day"]
    return aggregate(
        bucketed_df, keys, {"n_rows": "sum(n_rows)", "mean_aqi": _weighted_mean_expr()}
    )


def summarise_by_weekday(means: DataFrame) -> DataFrame:
    """Return mean AQI by day of week, where Monday is 0."""
    return _select_means_by(means, "day_of_week").selectExpr(
        *STATION_KEY,
        "day_of_week",
        f"{day_name('day_of_week')} AS day_name",
        "n_rows",
        "mean_aqi",
    )


def compute_weekend_effect(daily_means: DataFrame) -> DataFrame:
    """Compute the difference between weekend and weekday mean AQI from the output of :func:`summarise_by_weekday`."""
    agg_exprs = {
        "weekday_mean": _weighted_mean_expr(f"day_of_week < {SATURDAY}"),
        "weekend_mean": _weighted_mean_expr(f"day_of_week >= {SATURDAY}"),
    }
    diff = "(weekend_mean - weekday_mean)"
    direction = label_by_thresholds(diff, ">", [(FLOAT_TOLERANCE, "Higher")], "Lower")
    return with_columns(
        aggregate(daily_means, STATION_KEY, agg_exprs),
        {"difference": diff, "direction": direction},
    )


def summarise_by_month(means: DataFrame) -> DataFrame:
    """Return mean AQI by calendar month, flagging each station's highest and lowest.

    Empty months between a station's first and last month are included.
    """
    observed_df = with_columns(
        _select_means_by(means, "month"),
        {
            "station_rows": f"sum(n_rows) OVER ({_STATION_WINDOW})",
            "gap_end": f"coalesce(add_months(lead(month) OVER ({_STATION_WINDOW} ORDER BY month), -1), month)",
        },
    ).where(f"station_rows > {MONTHLY_ROW_THRESHOLD}")
    # Fill gaps by exploding each observed month into itself and any empty months before the next one.
    filled_df = with_columns(
        observed_df,
        {"month_start": "explode(sequence(month, gap_end, INTERVAL 1 MONTH))"},
    )
    monthly_df = filled_df.selectExpr(
        *STATION_KEY,
        "month_start",
        "date_format(month_start, 'MMMM yyyy') AS month_label",
        "IF(month_start = month, n_rows, 0) AS n_rows",
        "IF(month_start = month, mean_aqi, NULL) AS mean_aqi",
    )
    return with_columns(
        monthly_df,
        {
            "is_highest": _is_extreme_expr("DESC", "month_start"),
            "is_lowest": _is_extreme_expr("ASC", "month_start"),
        },
    )


def compute_monthly_trend(monthly_means: DataFrame) -> DataFrame:
    """Compare mean AQI between the first and last three months in the output of :func:`summarise_by_month`."""
    numbered_df = with_columns(
        monthly_means,
        {
            "month_no": f"row_number() OVER ({_STATION_WINDOW} ORDER BY month_start)",
            "n_months": f"int(count(*) OVER ({_STATION_WINDOW}))",
        },
    )
    agg_exprs = {
        "earlier_mean": f"avg(mean_aqi) FILTER (WHERE month_no <= {TREND_MONTHS})",
        "recent_mean": f"avg(mean_aqi) FILTER (WHERE month_no > n_months - {TREND_MONTHS})",
    }
    comparison_df = aggregate(
        numbered_df.where(f"n_months >= {TREND_MONTHS}"),
        [*STATION_KEY, "n_months"],
        agg_exprs,
    )
    return with_columns(
        comparison_df,
        {
            "trend": f"IF(recent_mean - earlier_mean > {FLOAT_TOLERANCE}, 'worsening', 'improving')",
            "change_pct": percent("abs(recent_mean - earlier_mean)", "earlier_mean"),
        },
    )
