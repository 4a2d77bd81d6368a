"""Settings that make small tables span multiple batches, chunks and partitions, and trigger hot key handling."""

import pytest

from airshed.llm import hot_keys, tasks


@pytest.fixture
def small_pieces(configure, monkeypatch) -> None:
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 3)
    monkeypatch.setattr(tasks, "CHUNK_BYTES", 5000)
    monkeypatch.setattr(hot_keys, "ROWS_PER_SALT", 4)
