"""Builders for small test datasets."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed.schemas import INPUT_SCHEMAS

START = datetime(2024, 1, 1)
NOW = datetime(2025, 3, 1)
NAN, INF = float("nan"), float("inf")
DEFAULT_READING_VALUES = {
    "station_name": "North",
    "latitude": 10.5,
    "longitude": 20.25,
    "aqi": 80.0,
    "pm25": 25.0,
    "pm10": 40.0,
    "o3": 30.0,
    "no2": 20.0,
    "so2": 5.0,
    "co": 400.0,
    "temperature": 25.0,
    "humidity": 60.0,
    "pressure": 1013.25,
    "wind_speed": 2.0,
    "dew_point": 15.0,
}
HISTORY_HEADER = "co,no,no2,o3,so2,pm2_5,pm10,nh3,temp,rhum,wspd,pres,aqi"
HISTORY_LINE = "410.5,0.2,21.5,64,7,42.5,80,3,25,60,2,1013.25,50.4"

_ids = count(1)


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after ``START`` (Monday, 2024-01-01)."""
    return START + timedelta(hours=hours)


def make_reading(
    hour: float = 0, station_id: str | None = "a", **overrides: object
) -> dict:
    """Build a reading with a unique ID, default values and any ``overrides``. Also usable as an update record."""
    record_id = next(_ids)
    key_fields = {
        "reading_id": record_id,
        "update_id": record_id,
        "station_id": station_id,
        "datetime": at(hour),
    }
    return {**key_fields, **DEFAULT_READING_VALUES, **overrides}


def series(station_id: str = "a", **columns: Sequence[object]) -> list[dict]:
    """Build consecutive hourly readings from the value sequences in ``columns``."""
    rows = (
        dict(zip(columns, values, strict=True))
        for values in zip(*columns.values(), strict=True)
    )
    return [
        make_reading(hour, station_id, **overrides)
        for hour, overrides in enumerate(rows)
    ]


def payload(body: object, hour: float = 0, station_id: str = "a") -> dict:
    """Build a feed payload with a unique ID. ``body`` is serialized as JSON unless it is a string or None."""
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "payload_id": next(_ids),
        "station_id": station_id,
        "collected_at": at(hour),
        "body": body_text,
    }


def build_api_response(aqi: object = 80, **sensors: object) -> dict:
    """Build the response body of a successful poll."""
    return {
        "status": "ok",
        "data": {
            "aqi": aqi,
            "iaqi": {key: {"v": value} for key, value in sensors.items()},
        },
    }


def build_history_rows(file_id: int, lines: Iterable[str]) -> list[dict]:
    """Build the numbered rows of a history CSV file: the header, followed by ``lines``."""
    numbered_lines = enumerate([HISTORY_HEADER, *lines], start=1)
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
    ]


def build_arrow_table(rows: Iterable[dict], schema: str = "readings") -> pa.Table:
    """Build an Arrow table from ``rows``. ``schema`` is an input table name or a DDL string."""
    return pa.Table.from_pylist(
        list(rows),
        to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))),
    )


def frame(
    spark: SparkSession, rows: Iterable[dict], schema: str = "readings"
) -> DataFrame:
    """Build a DataFrame from ``rows`` using :func:`build_arrow_table`."""
    return spark.createDataFrame(
        build_arrow_table(rows, schema),
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema)),
    )


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet and return its path. Tables not provided are empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            build_arrow_table(tables.get(table_name, []), table_name),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def get_column_values(
    df: DataFrame, column: str, order_by: Sequence[str] = ("station_id", "datetime")
) -> list:
    """Collect the values of ``column``, sorted by ``order_by``."""
    return df.orderBy(*order_by).select(column).toArrow()[column].to_pylist()


def only(df: DataFrame) -> dict:
    """Return the row of a single-row DataFrame as a dict."""
    (row,) = df.toArrow().to_pylist()
    return row
