"""Tests for keyed tables, workspace storage and scratch folders."""

from pathlib import Path

import pytest

from airshed.operators.frames import create_literal_df
from airshed.sources import keyed_table
from airshed.sources.keyed_table import KeyedTable, SchemaMismatchError
from airshed.sources.scratch import scratch_folder, scratch_scope, stage
from tests.builders import frame

SCHEMA = "key STRING, value INT"


@pytest.fixture
def table(folder) -> KeyedTable:
    return KeyedTable(folder, ["key"]).create_if_absent(SCHEMA)


@pytest.fixture
def batch(spark):
    return lambda *rows: create_literal_df(spark, rows, SCHEMA)


def content(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_upsert_replaces_all_rows_for_matching_key(table, batch):
    assert table.is_blank() and content(table.read()) == []
    table.upsert(batch(("a", 1), ("a", 2), ("b", 3)))
    snapshot_df = table.read()
    table.upsert(batch(("a", None), ("c", 4)))
    table.upsert(batch())
    assert content(table.read()) == [("a", None), ("b", 3), ("c", 4)]
    assert content(snapshot_df) == [("a", 1), ("a", 2), ("b", 3)]


def test_replace_deletes_keys_without_replacement_rows(table, batch):
    table.upsert(batch(("a", 1), ("b", 2), ("c", 3)))
    table.replace(batch(("a", 0), ("b", 0)), batch(("a", 5)))
    assert content(table.read()) == [("a", 5), ("c", 3)]


def test_uncommitted_write_is_ignored_and_not_deleted(table, batch):
    table.upsert(batch(("a", 1)))
    uncommitted_dir = table.folder.next("commit")
    batch(("a", 2), ("b", 2)).write.parquet(uncommitted_dir.path)
    assert content(table.read()) == [("a", 1)]
    table.upsert(batch(("b", 3)))
    assert content(table.read()) == [("a", 1), ("b", 3)]
    assert uncommitted_dir.exists()


def test_commits_are_compacted_into_full_snapshot(table, batch, monkeypatch):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER_COMMITS", 2)
    for value in range(3):
        table.upsert(batch(("a", value), (str(value), value)))
    assert (
        content(table.writes())
        == content(table.read())
        == [("0", 0), ("1", 1), ("2", 2), ("a", 2)]
    )
    assert [Path(path).exists() for path in table.obsolete_folders()] == [True] * 3


@pytest.mark.parametrize(
    "columns", [["key"], ["key", "string(value) AS value"], ["*", "1 AS extra"]]
)
def test_upsert_rejects_schema_mismatch(table, batch, columns):
    with pytest.raises(SchemaMismatchError):
        table.upsert(batch(("a", 1)).selectExpr(*columns))
    assert table.is_blank()


def test_reading_missing_version_returns_none(workspace):
    assert workspace.features.read().count() == 0
    assert workspace.store.read(version=2) is None


def test_settings_are_never_overwritten(folder):
    folder.write_json("settings.json", {"a": [1.5, "é"]})
    with pytest.raises(FileExistsError):
        folder.write_json("settings.json", {})
    assert folder.read_json("settings.json") == {"a": [1.5, "é"]}


def test_scratch_scope_removes_only_its_own_tables(spark):
    staged_df = stage(spark.range(3))
    with scratch_scope(spark):
        scoped_dir = scratch_folder(spark)
        scoped_dir.mark()
    assert not scoped_dir.exists()
    assert staged_df.count() == 3


def test_small_commits_to_large_table_are_compacted_by_commit_count(
    spark, table, batch, monkeypatch
):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER_COMMITS", 4)
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER_SHARE", 1000)
    table.upsert(batch(("a", 0), ("gone", 0), ("old", 0)))
    table.replace(
        batch(("gone", 0)),
        spark.range(3000).selectExpr("md5(string(id)) AS key", "-1 AS value"),
    )
    for value in range(1, 8):
        table.upsert(batch(("a", value), (str(value), value)))
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 4
    assert content(table.read().where("value >= 0")) == [
        *((str(n), n) for n in range(1, 8)),
        ("a", 7),
        ("old", 0),
    ]
    assert table.read().count() == 3009
    assert [path[-1] for path in table.obsolete_folders()[:2]] == ["3", "4"]
