"""Pairwise comparison within hash buckets, without materialising all pairs or capping bucket size.

1. :func:`find_shared_buckets` drops singleton buckets. Only ids are shuffled up to this point.
2. :func:`build_leader_tiles` pairs each item in a large bucket with one representative item, the leader. From these
   comparisons, one per item, the caller forms *groups* whose members need not be compared with each other.
3. :func:`build_cross_group_tiles` covers the remaining pairs in each bucket. Large buckets are split into blocks, and
   a *tile* is one block or a pair of blocks. Blocks of the bucket's largest group are not paired with each other, so
   a large cluster of near-duplicates is processed in linear time.

Spark shuffles one row per item and tile. Pairs are only generated inside tasks, in batches (:func:`iter_tile_pairs`).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airshed.llm.arrays import expand_ranges, run_ends, slices_by_weight
from airshed.llm.hot_keys import HotKeys
from airshed.llm.tasks import BatchTransform, map_groups, numpy_columns
from airshed.operators.frames import aggregate, with_columns
from airshed.sources.scratch import stage

TILE_KEY = ("bucket", "tile")
LARGE_BUCKET_THRESHOLD = 8
PAIR_BATCH_SIZE = 2**15

# A tile either pairs its items with each other (_WITHIN) or pairs every _LEFT item with every _RIGHT item.
_WITHIN, _LEFT, _RIGHT = range(3)


@dataclass(frozen=True)
class Buckets:
    """Bucket membership rows (``id``, ``band``, ``bucket`` and bucket ``size``) and the hot bucket keys."""

    members: DataFrame
    hot: HotKeys


def find_shared_buckets(keys_df: DataFrame) -> Buckets:
    """Filter (``id``, ``band``, ``bucket``) rows to buckets with more than one item."""
    sizes_df = stage(
        aggregate(keys_df, ["bucket"], {"size": "count(*)"}).where("size > 1")
    )
    hot_keys = HotKeys.from_sizes(sizes_df, ["bucket"], "size")
    return Buckets(
        stage(hot_keys.join(keys_df, sizes_df.hint("shuffle_hash"), ["id"])), hot_keys
    )


def build_leader_tiles(
    buckets: Buckets, items_df: DataFrame, block_size: int
) -> DataFrame:
    """Build tiles that pair each member of a large bucket with one leader.

    A bucket's leader is its most representative member: the one whose large buckets have the highest total size. Each
    item is assigned the most frequent leader among its buckets. The output includes the columns of ``items_df``.
    """
    large_buckets_df = buckets.members.where(f"size > {LARGE_BUCKET_THRESHOLD}")
    weighted_df = with_columns(
        large_buckets_df, {"weight": "sum(size) OVER (PARTITION BY id)"}
    )
    leaders_df = stage(
        aggregate(
            weighted_df, ["bucket"], {"leader": "min_by(id, struct(-weight, id))"}
        )
    )
    assignment_exprs = {
        "bucket": "mode(leader, true)",
        "tile": f"pmod(xxhash64(id), ceil(max(size) / {block_size}))",
    }
    candidates_df = buckets.hot.join(large_buckets_df, leaders_df, ["id"]).drop(
        "bucket"
    )
    assignments_df = aggregate(candidates_df, ["id"], assignment_exprs).where(
        "id != bucket"
    )
    tile_members_df = assignments_df.selectExpr(
        *TILE_KEY, f"stack(2, bucket, {_LEFT}, id, {_RIGHT}) AS (id, side)"
    ).distinct()
    return with_columns(tile_members_df, {"group_id": "id"}).join(items_df, "id")


def build_cross_group_tiles(
    buckets: Buckets, groups_df: DataFrame, items_df: DataFrame, block_size: int
) -> DataFrame:
    """Build tiles that cover all cross-group pairs in each bucket. The output includes the columns of ``items_df``.

    ``groups_df`` maps ``id`` to ``group_id``; unmatched items use their own id as the group id.
    """
    members_df = with_columns(
        buckets.members.join(groups_df, "id", "left"),
        {"group_id": "coalesce(group_id, id)"},
    )
    group_sizes_df = aggregate(members_df, ["bucket", "group_id"], {"n": "count(*)"})
    bucket_stats_df = aggregate(
        group_sizes_df,
        ["bucket"],
        {"main": "max(struct(n, group_id))", "total": "sum(n)"},
    )
    multi_group_df = with_columns(
        bucket_stats_df.where("total > main.n"),
        {"main": f"if(total > {block_size}, main, NULL)"},
    )
    layout_df = multi_group_df.selectExpr(
        "bucket",
        "main.group_id AS main_group",
        f"ceil(coalesce(main.n, 0) / {block_size}) AS main_blocks",
        f"ceil((total - coalesce(main.n, 0)) / {block_size}) AS open_blocks",
    )
    in_main_group = "group_id <=> main_group"
    block_members_df = buckets.hot.join(
        members_df, stage(layout_df), ["id"]
    ).selectExpr(
        "id",
        "group_id",
        "band",
        "bucket",
        "open_blocks",
        f"if({in_main_group}, open_blocks + pmod(xxhash64(id), main_blocks), pmod(xxhash64(id), open_blocks)) AS block",
        f"open_blocks + if({in_main_group}, 0, main_blocks) AS n_partners",
    )
    tile_members_df = with_columns(
        block_members_df.join(items_df, "id"),
        {"partner": "explode(sequence(0, n_partners - 1))"},
    )
    tile_exprs = {
        "tile": "greatest(block, partner) * open_blocks + least(block, partner)",
        "side": f"CASE WHEN block = partner THEN {_WITHIN} WHEN block < partner THEN {_LEFT} ELSE {_RIGHT} END",
    }
    return with_columns(tile_members_df, tile_exprs).select(
        *TILE_KEY, "side", "band", "group_id", *items_df.columns
    )


def map_tiles(tiles_df: DataFrame, work: BatchTransform, schema: str) -> DataFrame:
    """Apply ``work`` to batches of complete tiles, sorted as :func:`iter_tile_pairs` requires."""
    return map_groups(tiles_df, TILE_KEY, work, schema, order=["side"])


def iter_tile_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right row indices of the cross-group pairs in a batch of tiles, in chunks of bounded size."""
    bucket, tile, side, group_id = numpy_columns(batch, *TILE_KEY, "side", "group_id")
    row_indices = np.arange(len(batch))
    first_partner = np.where(
        side == _WITHIN, row_indices + 1, run_ends(bucket, tile, side)
    )
    n_partners = run_ends(bucket, tile) - first_partner
    for row_slice in slices_by_weight(n_partners, PAIR_BATCH_SIZE):
        left = np.repeat(row_indices[row_slice], n_partners[row_slice])
        right = expand_ranges(first_partner[row_slice], n_partners[row_slice])
        is_cross_group = group_id[left] != group_id[right]
        yield left[is_cross_group], right[is_cross_group]
