"""Exact top-k search by integer inner product, over a sharded impact-ordered index.

Rows are hash-partitioned by id into shards, and queries into blocks, so neither side has to fit on one machine and
duplicate vectors do not cause skew. Every block is searched against every shard (:mod:`airshed.llm.impacts`), and each
task outputs at most ``k`` results per query.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from airshed.llm.arrays import run_offsets, to_padded_matrix
from airshed.llm.impacts import ImpactShard
from airshed.llm.tasks import Columns, map_groups
from airshed.operators.frames import (
    aggregate,
    get_num_partitions,
    top_n_per_key,
    with_columns,
)
from airshed.sources.scratch import stage

# Small enough that one batch's scores against a shard fit in a core's CPU cache.
_QUERY_BATCH_SIZE = 128
_RESULT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)


def quantise_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise each ``embedding`` component to ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Drops rows with a null id, a null vector, a null or non-finite component, or a squared norm that would overflow a
    64-bit score. Deduplicates by id, keeping the lexicographically smallest vector.
    """
    squared_norm = f"aggregate(embedding, 0D, (total, x) -> total + pow(abs({scale} * double(x)) + 1, 2))"
    valid_df = vectors.select("vec_id", "embedding").where(
        f"vec_id IS NOT NULL AND {squared_norm} < 9.2E18"
    )
    quantise_exprs = {
        "vec_id": "bigint(vec_id)",
        "vector": f"transform(embedding, x -> floor({scale} * double(x)))",
    }
    return aggregate(
        with_columns(valid_df, quantise_exprs), ["vec_id"], {"vector": "min(vector)"}
    )


def build_index(vectors: DataFrame, shard_rows: int = 4096) -> DataFrame:
    """Index the output of :func:`quantise_vectors`. The result has one row per shard and can be saved for reuse."""

    def build_shards(chunk: pa.RecordBatch) -> Iterator[Columns]:
        offsets = run_offsets(chunk["shard"].to_numpy())
        for rows in map(chunk.slice, offsets[:-1], np.diff(offsets)):
            shard = ImpactShard.build(
                rows["vec_id"].to_numpy(), to_padded_matrix(rows["vector"])
            )
            yield {"shard": rows["shard"][:1], "postings": [shard.to_bytes()]}

    sharded_df, _ = _assign_hash_partitions(vectors, "shard", shard_rows)
    return stage(
        map_groups(sharded_df, ["shard"], build_shards, "shard BIGINT, postings BINARY")
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_rows: int = 4096,
) -> DataFrame:
    """Return up to ``k`` top-scoring matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` is the output of :func:`quantise_vectors`. Ties go to the smaller id, and shorter vectors are
    zero-padded. With ``skip_own_id``, the row with the same id as the query is excluded.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    blocks, n_blocks = _assign_hash_partitions(queries, "block", block_rows)
    (n_shards,) = index.selectExpr("coalesce(max(shard), 0) + 1").first()
    n_tasks = min(get_num_partitions(index, 2), n_blocks * n_shards)
    # Assign each task consecutive shards for the same block, so it can reduce their results to k before the shuffle.
    task_expr = f"int((block * {n_shards} + shard) DIV {math.ceil(n_blocks * n_shards / n_tasks)})"
    grouped_queries, grouped_shards = (
        with_columns(
            with_columns(
                df, {replica_col: f"explode(sequence(0L, {n_replicas - 1}L))"}
            ),
            {"task": task_expr},
        )
        .repartitionById(n_tasks, "task")
        .groupBy("task", "block", "shard")
        for df, replica_col, n_replicas in (
            (blocks, "shard", n_shards),
            (index, "block", n_blocks),
        )
    )
    candidates_df = grouped_queries.cogroup(grouped_shards).applyInArrow(
        _make_shard_searcher(k, skip_own_id), from_arrow_schema(_RESULT_SCHEMA)
    )
    top_k_df = top_n_per_key(candidates_df, ["query_id"], "score DESC, vec_id", k)
    return top_k_df.selectExpr("query_id", "place AS rank", "vec_id", "score")


def _assign_hash_partitions(
    vectors: DataFrame, partition_col: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    n_partitions = max(1, math.ceil(vectors.count() / rows_per_partition))
    return (
        vectors.selectExpr(
            "vec_id",
            "vector",
            f"pmod(xxhash64(vec_id), {n_partitions}) AS {partition_col}",
        ),
        n_partitions,
    )


def _make_shard_searcher(
    k: int, skip_own_id: bool
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search_shard(block: pa.Table, shards: pa.Table) -> pa.Table:
        results = [np.empty((0, 3), np.int64)]
        for shard in map(ImpactShard.from_bytes, shards["postings"].to_pylist()):
            for batch in block.to_batches(_QUERY_BATCH_SIZE):
                hits = shard.search(
                    batch["vec_id"].to_numpy(),
                    to_padded_matrix(batch["vector"]),
                    k,
                    skip_own_id,
                )
                results += [
                    np.column_stack([np.full(len(ids), query_id), ids, scores])
                    for query_id, ids, scores in hits
                ]
        return pa.table(list(np.concatenate(results).T), _RESULT_SCHEMA)

    return search_shard
