"""Embedding deduplication using Euclidean p-stable LSH (Datar et al., 2004) and exact cosine verification.

For unit vectors, a cosine similarity threshold is equivalent to a distance threshold. Each hash table quantises several
Gaussian projections, and vectors that share a bucket in any table become candidates for exact comparison.

Large groups of near-duplicates skip pairwise comparison. By the triangle inequality, all vectors within half the
threshold angle of the same leader match each other, so those matches are counted without being enumerated.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airshed.llm.arrays import hash_rows, label_components, to_padded_matrix
from airshed.llm.buckets import (
    build_leader_tiles,
    map_tiles,
    build_cross_group_tiles,
    find_shared_buckets,
    iter_tile_pairs,
)
from airshed.llm.components import connected_components
from airshed.llm.hot_keys import HotKeys
from airshed.llm.tasks import Columns, map_chunks, numpy_columns
from airshed.operators.frames import aggregate, with_columns
from airshed.sources.scratch import stage

# Bucket width as a multiple of the threshold distance.
BUCKET_WIDTH_RATIO = 4.0
# Target average number of unrelated vectors that share a vector's bucket.
TARGET_RANDOM_COLLISIONS = 0.1
_VALUES_PER_BATCH = 2**20
_ROUNDING_MARGIN = 1e-12


@dataclass(frozen=True)
class HashTables:
    """A set of ``tables`` LSH functions, each quantising ``projections`` Gaussian projections to bins of ``width``."""

    tables: int
    projections: int
    width: float
    seed: int

    @classmethod
    def design(
        cls, threshold: float, recall: float, population: int, seed: int
    ) -> "HashTables":
        """Choose enough projections to separate ``population`` unrelated vectors and enough tables for ``recall``."""
        distance = math.sqrt(2 - 2 * threshold)
        p_near = _collision_probability(BUCKET_WIDTH_RATIO)
        p_far = _collision_probability(BUCKET_WIDTH_RATIO * distance / math.sqrt(2))
        n_projections = math.ceil(
            math.log(TARGET_RANDOM_COLLISIONS / max(population, 1)) / math.log(p_far)
        )
        n_tables = math.ceil(math.log1p(-recall) / math.log1p(-(p_near**n_projections)))
        return cls(n_tables, n_projections, BUCKET_WIDTH_RATIO * distance, seed)

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each unit vector in each table. Trailing zero padding does not affect the keys."""
        rng = np.random.default_rng(self.seed)
        n_projections = self.tables * self.projections
        shifts = rng.random(n_projections)
        directions = (
            rng.standard_normal((unit_vectors.shape[1], n_projections)) / self.width
        )
        keys = np.empty((len(unit_vectors), self.tables), np.uint64)
        step = _VALUES_PER_BATCH // n_projections + 1
        for start in range(0, len(unit_vectors), step):
            bins = (
                np.floor(unit_vectors[start : start + step] @ directions + shifts)
                .astype(np.int64)
                .view(np.uint64)
            )
            keys[start : start + step] = hash_rows(
                bins.reshape(-1, self.projections)
            ).reshape(-1, self.tables)
        return keys.view(np.int64)


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points collide in one projection, given the bin width to distance ``ratio``."""
    return (
        math.erf(ratio / math.sqrt(2))
        + math.sqrt(2 / math.pi) * math.expm1(-(ratio**2) / 2) / ratio
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    recall: float = 0.99,
    seed: int = 1,
    block_size: int = 256,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and ``kept`` for each row.

    Two vectors match if they have the same dimension, the same value in the ``within`` column, and a double-precision
    cosine similarity of at least ``threshold``. Pairs exactly at the threshold are found with probability ``recall``,
    and closer pairs with higher probability. Rows with a null id or ``within`` value never match, nor do vectors that
    are null, empty, all zeros or contain a null or non-finite element. Rows with the same id count once, using the
    valid vector that sorts first. ``block_size`` controls how the work is split and does not affect the result.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall must lie between 0 and 1.")
    valid_vectors = stage(_prepare_vectors(vectors, within))
    distinct_vectors = stage(
        aggregate(
            valid_vectors, ["scope", "vector"], {"id": "min(id)", "copies": "count(*)"}
        )
    )
    items = distinct_vectors.select("id", "scope", "vector", "copies")
    (max_scope_size,) = (
        distinct_vectors.groupBy("scope")
        .count()
        .selectExpr("coalesce(max(count), 0)")
        .first()
    )
    hashing = HashTables.design(threshold, recall, max_scope_size, seed)

    buckets = find_shared_buckets(_bucket_keys(items, hashing))
    assign_groups = partial(
        _assign_to_leaders, math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    )
    groups = stage(
        map_tiles(
            build_leader_tiles(buckets, items, block_size),
            assign_groups,
            "id BIGINT, group_id BIGINT",
        )
    )
    tiles = build_cross_group_tiles(buckets, groups, items, block_size)
    matches = stage(
        map_tiles(
            tiles,
            partial(_compare_candidate_pairs, threshold, hashing),
            "id BIGINT, root BIGINT, n_links BIGINT",
        )
    )
    components = connected_components(groups.union(matches.select("id", "root"))).toDF(
        "id", "root"
    )

    clustered = _count_links(distinct_vectors, groups, matches).join(
        components, "id", "left"
    )
    per_vector = stage(
        clustered.selectExpr("scope", "vector", "n_links", "coalesce(root, id) AS root")
    )
    hot_vectors = HotKeys.from_sizes(distinct_vectors, ["scope", "vector"], "copies")
    per_id = hot_vectors.join(valid_vectors, per_vector, ["id"]).select(
        "id", "n_links", "root"
    )
    return (
        vectors.selectExpr("bigint(vec_id) AS id")
        .join(per_id, "id", "left")
        .selectExpr(
            "id AS vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(root, id) AS component_id",
        )
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )


def _prepare_vectors(vectors: DataFrame, within: str | None) -> DataFrame:
    """Return one valid ``vector`` per ``id``, with a ``scope`` blocking key built from its dimension and label."""
    label_expr = f"string(`{within}`)" if within else "''"
    scoped_vectors = vectors.selectExpr(
        "bigint(vec_id) AS id",
        f"concat(size(embedding), ' ', {label_expr}) AS scope",
        "embedding AS vector",
    )
    is_finite_nonzero = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    valid_vectors = scoped_vectors.where(
        f"id IS NOT NULL AND scope IS NOT NULL AND {is_finite_nonzero}"
    )
    return aggregate(
        valid_vectors, ["id"], {"least": "min(struct(scope, vector))"}
    ).select("id", "least.*")


def _unit_vectors(chunk: pa.RecordBatch) -> np.ndarray:
    matrix = to_padded_matrix(chunk["vector"]).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_similarities(
    unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    similarities = np.empty(len(left))
    step = _VALUES_PER_BATCH // unit_vectors.shape[1] + 1
    for start in range(0, len(left), step):
        batch = slice(start, start + step)
        similarities[batch] = np.einsum(
            "ij,ij->i", unit_vectors[left[batch]], unit_vectors[right[batch]]
        )
    return similarities


def _bucket_keys(items: DataFrame, hashing: HashTables) -> DataFrame:
    def hash_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        keys = hashing.keys(_unit_vectors(chunk))
        yield {"id": chunk["id"], "scope": chunk["scope"], "cells": list(keys)}

    hashed = stage(
        map_chunks(items, hash_chunk, "id BIGINT, scope STRING, cells ARRAY<BIGINT>")
    )
    exploded = hashed.selectExpr("id", "scope", "posexplode(cells) AS (band, cell)")
    return exploded.selectExpr("id", "band", "xxhash64(scope, band, cell) AS bucket")


def _assign_to_leaders(least_cosine: float, chunk: pa.RecordBatch) -> Iterator[Columns]:
    unit_vectors = _unit_vectors(chunk)
    ids = chunk["id"].to_numpy()
    for leader, candidate in iter_tile_pairs(chunk):
        is_close = _cosine_similarities(unit_vectors, leader, candidate) >= least_cosine
        yield {"id": ids[candidate[is_close]], "group_id": ids[leader[is_close]]}


def _compare_candidate_pairs(
    threshold: float, hashing: HashTables, chunk: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield each matched row's local match count and ``root``. Pairs count only in the first table they collide in."""
    ids, copies, band, scope = numpy_columns(chunk, "id", "copies", "band", "scope")
    unit_vectors = _unit_vectors(chunk)
    keys = hashing.keys(unit_vectors)
    n_links = np.zeros(len(chunk), np.int64)
    root = np.arange(len(chunk))
    for left, right in iter_tile_pairs(chunk):
        is_first_collision = (keys[left] == keys[right]).argmax(axis=1) == band[left]
        left = left[is_first_collision]
        right = right[is_first_collision]
        is_match = (_cosine_similarities(unit_vectors, left, right) >= threshold) & (
            scope[left] == scope[right]
        )
        left, right = left[is_match], right[is_match]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        root = label_components(len(chunk), root[left], root[right])[root]
    matched_rows = np.flatnonzero(n_links)
    yield {
        "id": ids[matched_rows],
        "root": ids[root[matched_rows]],
        "n_links": n_links[matched_rows],
    }


def _count_links(
    distinct_vectors: DataFrame, groups: DataFrame, matches: DataFrame
) -> DataFrame:
    """Add ``n_links``: the number of other rows in the vector's group plus its cross-group ``matches``."""
    grouped = with_columns(
        distinct_vectors.join(groups, "id", "left"),
        {"group_id": "coalesce(group_id, id)"},
    )
    in_group_counts = stage(
        aggregate(grouped, ["group_id"], {"inside": "sum(copies) - 1"})
    )
    cross_group_counts = aggregate(matches, ["id"], {"outside": "sum(n_links)"})
    hot_groups = HotKeys.from_sizes(in_group_counts, ["group_id"], "inside")
    joined = hot_groups.join(grouped, in_group_counts, ["id"]).join(
        cross_group_counts, "id", "left"
    )
    return with_columns(joined, {"n_links": "inside + coalesce(outside, 0)"})
