"""Edge-case rows to append to the small test tables. All data, including the malformed text, is synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from airshed.schemas import INPUT_SCHEMAS, MEASURES
from tests.builders import (
    HISTORY_LINE,
    INF,
    NAN,
    NOW,
    DEFAULT_READING_VALUES,
    at,
    build_history_rows,
    payload,
    make_reading,
    build_api_response,
    series,
)

EDGE_CASE_NAMES = [
    "",
    " padded ",
    'a "quoted", name',
    "back\\slash\\",
    "two\nlines",
    "win\r\ndows\r",
    "é",
    None,
]


def _build_readings() -> list[dict]:
    sawtooth = [60 + 7 * (i % 9) + i / 10 for i in range(70)]
    return [
        *(
            make_reading(0, station_id)
            for station_id in ("x", "X", "x ", "", "é", "é", "o'clock/1=2")
        ),
        *[make_reading(0, "copies")] * 90,
        *(make_reading(0, "corrections", aqi=aqi, pm25=aqi / 3) for aqi in sawtooth),
        *(
            make_reading(hour, "blank", **dict.fromkeys(DEFAULT_READING_VALUES))
            for hour in range(5)
        ),
        *(
            make_reading(hour, "marked", **dict.fromkeys(MEASURES, -1.0))
            for hour in range(5)
        ),
        *(
            make_reading(hour * 100, "stuck", pm25=0.1, pressure=1013.3)
            for hour in range(40)
        ),
        *series(
            "unbounded",
            aqi=[INF, -INF, NAN, *sawtooth],
            pm10=[*sawtooth, INF, NAN, -INF],
            o3=[NAN, *sawtooth, INF, 1],
        ),
        *series("no gas", aqi=sawtooth, so2=[0.0] * len(sawtooth)),
        *series(
            "edges",
            aqi=[0, 50, 50.1, 100, 150, 200, 300, 301, 499.9, 500, -5],
            temperature=[-273.15] * 11,
        ),
        make_reading(0, "clock", datetime=datetime(2024, 3, 10, 2, 30)),
        make_reading(0, "clock", datetime=datetime(2024, 11, 3, 1, 30, 59, 999999)),
        make_reading(0, "clock", datetime=datetime(1969, 12, 31, 23, 59, 59, 500000)),
        make_reading(0, "clock", datetime=NOW, latitude=NAN),
        make_reading(0, "clock", datetime=NOW.replace(microsecond=1)),
    ]


def _build_payloads() -> list[dict]:
    last_day_hour = 424 * 24
    bodies = [
        build_api_response(
            "12.5",
            pm25="-",
            pm10=None,
            o3=[1],
            no2={"x": 1},
            so2=True,
            co="1e3",
            t=-4,
            PM25=9,
        ),
        build_api_response(pm25="NaN", pm10="Infinity", o3="1e999"),
        {"status": "ok", "data": {"city": "text", "iaqi": [1, 2], "aqi": {"v": 3}}},
        {
            "status": "ok",
            "data": {
                "city": {"name": ' a "b"\né ', "geo": ["1.5"]},
                "iaqi": {"pm25": 7},
            },
        },
        {"status": "ok", "data": {"unknown": None}},
        {"status": "ok", "data": '{"aqi": 5}'},
        {"status": "ok", "data": [1]},
        {"status": "ok ", "data": {"aqi": 5}},
        {"status": ["ok"], "data": 17},
        {"Status": "ok", "data": ""},
        '{"status": "ok", "data": {"aqi": 5}} trailing',
        '{"status": "ok", "data": {"aqi": 5}}{}',
        ' \n{"data": {"aqi": 5}, "status": "ok"}\r\n',
        "{'status': 'ok', 'data': {'aqi': 5}}",
        "null",
        "{}",
    ]
    retries = [
        payload(body, last_day_hour - 12, "x")
        for body in (build_api_response(1), build_api_response(2), "<html>")
    ]
    edge_case_payloads = [
        payload(body, last_day_hour - 12 * i, "odd") for i, body in enumerate(bodies)
    ]
    return [
        *edge_case_payloads,
        *retries,
        *retries,
        payload(build_api_response(3), last_day_hour + 24, "x"),
        payload(build_api_response(4), 0, "x"),
    ]


def _build_score_row(
    run_id: int, model_name: str, r2: float | None, **overrides: object
) -> dict:
    return {
        "run_id": run_id,
        "model_name": model_name,
        "r2": r2,
        "rmse": 10.0,
        "mae": 5.0,
        **overrides,
    }


def _build_edge_case_rows() -> dict[str, list[dict]]:
    base_run = {"run_mode": "single", "horizon": 1, "trained_at": at(0)}
    base_prediction = {
        "run_id": 1,
        "model_name": "m",
        "label_name": "aqi",
        "datetime": at(0),
        "actual": 0.1,
    }
    base_document = {"station_id": "x", "published_at": at(0)}
    base_entry = {"station_id": "x", "model_name": "aqi_aqi_b", "artifact_path": "p"}
    return {
        "readings": _build_readings(),
        "reading_updates": [
            *(
                make_reading(
                    0, None, station_name=name, aqi=0.1 + 0.2, co=1e-300, o3=INF
                )
                for name in EDGE_CASE_NAMES
            ),
            make_reading(0, "", datetime=None),
            make_reading(0, None, datetime=datetime(2024, 3, 10, 2, 30, 0, 1)),
            make_reading(0, "x", **dict.fromkeys(DEFAULT_READING_VALUES)),
            make_reading(0, "new"),
        ],
        "feed_payloads": _build_payloads(),
        "history_files": [
            {
                "file_id": 1,
                "station_id": "x",
                "uploaded_at": at(1),
                "file_name": "one.csv",
            },
            {
                "file_id": 2,
                "station_id": "x",
                "uploaded_at": at(2),
                "file_name": "two.csv",
            },
            {
                "file_id": 3,
                "station_id": "x",
                "uploaded_at": at(0),
                "file_name": "lost.csv",
            },
            {
                "file_id": 5,
                "station_id": "y",
                "uploaded_at": datetime(2024, 3, 10, 4),
                "file_name": "dst.csv",
            },
        ],
        "history_lines": [
            *build_history_rows(
                1,
                [
                    HISTORY_LINE,
                    " \t\r",
                    "inf,,NA,1e2,-.5, 43.5 ,1f,x,0,85,,-9999,\r",
                    HISTORY_LINE,
                ]
                * 2,
            ),
            *build_history_rows(2, [HISTORY_LINE] * 2),
            *build_history_rows(4, [HISTORY_LINE]),
            *build_history_rows(5, [HISTORY_LINE] * 5),
        ],
        "training_runs": [
            {**base_run, "run_id": 1, "station_id": "corrections"},
            {
                **base_run,
                "run_id": 2,
                "station_id": "nowhere",
                "trained_at": datetime(2024, 3, 10, 2, 30, 0, 120),
            },
            {**base_run, "run_id": 3, "station_id": "edges", "trained_at": at(4)},
        ],
        "model_scores": [
            _build_score_row(1, "b", 0.9, day_outputs=[1.0, NAN, -5.0, 7.0]),
            _build_score_row(1, "B ", 0.9, mae=INF, day_outputs=[]),
            _build_score_row(2, "a.b", 0.7, day_outputs=[None, 50.0]),
            _build_score_row(3, "m", -INF, day_outputs=[10.0, 10.0, 10.0]),
            _build_score_row(4, "m", 0.5),
        ],
        "holdout_predictions": [
            *(
                {**base_prediction, "prediction_id": i, "predicted": 0.1}
                for i in (1, 2, 3, 3)
            ),
            *(
                {**base_prediction, "prediction_id": 4 + i, "fold": 1, "predicted": x}
                for i, x in enumerate((0.1, 2, INF))
            ),
        ],
        "result_documents": [
            {
                **base_document,
                "run_id": 1,
                "body": '{"best_model": "z", "predictions_next_3_days": {"z": [{"day": 1}]}}',
            },
            {
                **base_document,
                "run_id": 2,
                "body": '{"predictions_next_3_days": {"z": [{"aqi": -1}, {}], "a": [{}]}}',
            },
            {**base_document, "run_id": 3, "body": "{} {}"},
            {**base_document, "run_id": 4, "body": "[{}]"},
            {
                **base_document,
                "run_id": 5,
                "station_id": "y",
                "body": '{"timestamp": null, "model_comparison": [{}]}',
            },
        ],
        "model_registry": [
            {
                **base_entry,
                "entry_id": 1,
                "model_version": 1,
                "metrics": [{"metric": "R2", "score": 0.0}],
            },
            {
                **base_entry,
                "entry_id": 2,
                "model_version": 2,
                "metrics": [None, {"metric": "r2", "score": INF}],
            },
        ],
    }


def write_tables_with_edge_cases(source_dir: str, target_dir: Path) -> str:
    """Copy the input tables to ``target_dir``, appending the edge-case rows."""
    edge_case_rows = _build_edge_case_rows()
    for name in INPUT_SCHEMAS:
        table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        edge_case_table = pa.Table.from_pylist(
            edge_case_rows.get(name, []), table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), target_dir / f"{name}.parquet"
        )
    return str(target_dir)
