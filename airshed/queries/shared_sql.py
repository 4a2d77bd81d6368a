"""DuckDB SQL fragments shared by the reference queries.

The reference queries are deliberately naive and share no formulas with the Spark code they validate.
"""

from collections.abc import Iterable

from airshed.schemas import COORDINATES, MEASURES

NOW = "TIMESTAMP '2025-03-01 00:00:00'"
STATION_WINDOW = "PARTITION BY station_id"
SERIES_WINDOW = "PARTITION BY station_id ORDER BY datetime, reading_id"


def expand_template(
    template: str, values: Iterable[object], separator: str = ", "
) -> str:
    """Substitute each value for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", str(value)) for value in values)


def band(aqi: str, labels: str) -> str:
    """Return SQL that selects the health band label for ``aqi`` from the six-element list ``labels``."""
    return f"{labels}[1 + {expand_template(f'({aqi} > @)::INT', (50, 100, 150, 200, 300), ' + ')}]"


def category_code(aqi: str) -> str:
    """Return SQL for the health band code of ``aqi``: 1 to 6, or 0 if the AQI is missing."""
    return f"(CASE WHEN {aqi} <> -1 THEN {band(aqi, '[1, 2, 3, 4, 5, 6]')} ELSE 0 END)::BIGINT"


def category(aqi: str) -> str:
    """Return SQL for the health band name of ``aqi``."""
    labels = "['Good', 'Moderate', 'Unhealthy for Sensitive Groups', 'Unhealthy', 'Very Unhealthy', 'Hazardous']"
    return band(aqi, labels)


def calendar_features(timestamp: str) -> str:
    """Return the SQL select list for the cyclical encodings and period flags of ``timestamp``."""
    return f"""
        sin(2 * pi() * hour({timestamp}) / 24) AS hour_sin, cos(2 * pi() * hour({timestamp}) / 24) AS hour_cos,
        sin(2 * pi() * (isodow({timestamp}) - 1) / 7) AS day_sin,
        cos(2 * pi() * (isodow({timestamp}) - 1) / 7) AS day_cos,
        sin(2 * pi() * month({timestamp}) / 12) AS month_sin, cos(2 * pi() * month({timestamp}) / 12) AS month_cos,
        (isodow({timestamp}) > 5)::INT AS is_weekend,
        (hour({timestamp}) BETWEEN 7 AND 9 OR hour({timestamp}) BETWEEN 17 AND 19)::INT AS is_rush_hour,
        (hour({timestamp}) NOT BETWEEN 6 AND 21)::INT AS is_night"""


FINITE_VALUES = expand_template(
    "CASE WHEN isfinite(@) THEN @ END AS @", COORDINATES + MEASURES
)
DISTINCT_READINGS = f"(SELECT DISTINCT reading_id, station_id, datetime, station_name, {FINITE_VALUES} FROM readings)"
PLAUSIBLE_READINGS = f"(SELECT * FROM {DISTINCT_READINGS} WHERE aqi > 0 AND aqi < 500)"
DAY_PART = "((hour(datetime) > 6)::INT + (hour(datetime) > 12)::INT + (hour(datetime) > 18)::INT)"
DAY_PART_NAME = f"['Night', 'Morning', 'Afternoon', 'Evening'][1 + {DAY_PART}]"


def latest_records_sql(table: str, id_column: str) -> str:
    """Return a subquery that deduplicates ``table`` by station and timestamp, keeping the highest ``id_column``."""
    return f"""(
        SELECT station_id, datetime, station_name, {FINITE_VALUES} FROM {table}
        WHERE station_id IS NOT NULL AND datetime IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY station_id, datetime ORDER BY {id_column} DESC) = 1)"""
