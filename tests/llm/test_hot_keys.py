"""Test salted joins against their unsalted equivalents."""

from collections import Counter

import pytest

from airshed.llm import hot_keys
from airshed.llm.hot_keys import HotKeys


@pytest.fixture
def rows(spark, small_pieces):
    """Return a skewed DataFrame in which a third of the rows have key 0 and a sixth have a null key."""
    return spark.range(6000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id DIV 3 END AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 2000, 2).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(rows, lookup, how):
    skewed_keys = HotKeys.of(rows, ["key"])
    assert len(skewed_keys.hashes) == 2
    assert Counter(skewed_keys.join(rows, lookup, ["id"], how).collect()) == Counter(
        rows.join(lookup, "key", how).collect()
    )


def test_salting_spreads_hot_keys_across_partitions_without_aqe(
    rows, lookup, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", 20)
    joined_df = HotKeys.of(rows, ["key"]).join(rows, lookup, ["id"], "left")
    partition_sizes = Counter(
        row.task
        for row in joined_df.selectExpr(
            "value", "spark_partition_id() AS task"
        ).collect()
    )
    assert max(partition_sizes.values()) < 6000 / 8


def test_hot_key_limit_selects_most_frequent_keys_without_dropping_rows(
    rows, lookup, monkeypatch
):
    monkeypatch.setattr(hot_keys, "MAX_HOT_KEYS", 1)
    skewed_keys = HotKeys.of(rows, ["key"])
    assert skewed_keys.hashes == list(rows.selectExpr("xxhash64(0L)").first())
    assert skewed_keys.join(rows, lookup, ["id"], "left").count() == 6000


def test_empty_input_returns_no_rows(rows, lookup):
    empty_df = rows.limit(0)
    assert HotKeys.of(empty_df, ["key"]).join(empty_df, lookup, ["id"]).collect() == []
