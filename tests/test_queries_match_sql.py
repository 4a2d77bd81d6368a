"""Compare each query with its reference SQL, where available, on tables containing edge-case rows."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from airshed.queries.catalog import all_queries
from airshed.settings import MAX_SERIES_ROWS
from airshed.sources.scratch import scratch_scope
from tests.comparison import assert_same_rows, run_sql

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if find_spec(module := f"{query.__module__}_sql")
    and (statement := getattr(import_module(module), f"{name.upper()}_SQL", None))
}
# Also run these queries with a low row limit, so most series are too long for a single task.
LOW_SERIES_ROW_LIMITS = {
    "training_set": 195,
    "clean_readings": 60,
    "stream_series_features": 60,
    "history_parse": 60,
    "impute_station_median": 60,
    "median_smooth": 4,
    "multi_step_labels": 60,
    "time_series_folds": 60,
    "sequence_windows": 60,
    "statistical_summary": 4,
    "outlier_profile": 60,
    "trend_adjusted_forecast": 60,
    "model_register": 1,
}
CASES = [
    *LOW_SERIES_ROW_LIMITS.items(),
    *((name, MAX_SERIES_ROWS.default) for name in SQL_STATEMENTS),
]


@pytest.fixture(scope="module")
def results(spark, odd_tables, request):
    """Run the selected cases concurrently, since no single query saturates the cores on these small tables."""

    def run_query(name: str, max_rows: int):
        session = spark.newSession()
        session.conf.set(MAX_SERIES_ROWS.name, max_rows)
        with scratch_scope(session):
            return QUERIES[name](session, odd_tables).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["name"], case["max_rows"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "max_rows"), CASES)
def test_query_matches_sql(results, odd_tables, name, max_rows):
    assert_same_rows(
        results[name, max_rows].result(), run_sql(SQL_STATEMENTS[name], odd_tables)
    )
