"""Tests for the CLI, run in the shared test Spark session."""

import pyarrow.parquet as pq
import pytest

from airshed import cli
from airshed.sources.inputs import table_path

pytestmark = pytest.mark.usefixtures("spark")


def test_jobs_share_named_workspace_table(small_tables, tmp_path, capsys):
    table_args = ["--table", "north", "--table-version", "2"]
    common_args = [
        "--workspace",
        str(tmp_path / "shared"),
        *table_args,
        "--now",
        "2025-03-01",
    ]
    payloads_path = table_path(small_tables, "feed_payloads")
    cli.main(
        [
            "backfill",
            payloads_path,
            "--days",
            "10",
            "--interval-hours",
            "12",
            *common_args,
        ]
    )
    cli.main(["ingest-feed", payloads_path, *common_args])
    cli.main(["compact", *common_args])
    assert capsys.readouterr().out.count("features/north/v2/commit=") == 2

    cli.main(
        [
            "status",
            "--horizon-days",
            "1",
            "--output",
            str(tmp_path / "status"),
            *common_args,
        ]
    )
    cli.main(["query", "feed_ingest", small_tables, "--output", str(tmp_path / "rows")])
    assert sum(pq.read_table(tmp_path / "status")["n_rows"].to_pylist()) == len(
        pq.read_table(tmp_path / "rows")
    )


@pytest.mark.parametrize(
    "page", ["forecast", "models", "results", "registry", "verification"]
)
def test_dashboard_pages_render_for_empty_workspace(tmp_path, capsys, page):
    cli.main(["show", page, "--workspace", str(tmp_path)])
    assert "station_id" in capsys.readouterr().out


def test_training_flags_are_passed_to_job(tmp_path, monkeypatch):
    calls = []
    monkeypatch.setattr(cli.commands, "train", lambda *args: calls.append(args[-1]))
    cli.main(
        [
            "train",
            "--workspace",
            str(tmp_path),
            "--mode",
            "multi",
            "--tune",
            "--no-register",
            "--sequence-models",
        ]
    )
    (options,) = calls
    assert (
        options.horizon,
        options.tune,
        options.register,
        options.sequence_models,
    ) == (3, True, False, ())
