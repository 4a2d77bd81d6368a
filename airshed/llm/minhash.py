"""Near-duplicate document detection using MinHash LSH with sequential Bayesian verification.

Verification follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Documents whose signatures match in a band are
candidates. Their signatures are compared one batch of hashes at a time, and a pair is pruned as soon as the posterior
probability that it meets the threshold falls below ``miss_probability``. Only the texts of the remaining candidates
are shuffled, for an exact comparison of their shingle sets.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from airshed.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    pack_binary_column,
    unpack_binary_column,
    windows,
)
from airshed.llm.buckets import (
    TILE_KEY,
    build_leader_tiles,
    map_tiles,
    build_cross_group_tiles,
    find_shared_buckets,
    iter_tile_pairs,
)
from airshed.llm.components import connected_components
from airshed.llm.hot_keys import HotKeys
from airshed.llm.joins import (
    select_texts_with_id,
    prefilter_by_ids,
    text_of,
    unique_column_name,
)
from airshed.llm.tasks import Columns, map_chunks, map_groups, raw_texts, text_chunks
from airshed.llm.words import Words
from airshed.operators.frames import aggregate
from airshed.sources.scratch import stage


@dataclass(frozen=True)
class MinHashOptions:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band with probability 3e-6 and is pruned with a similar
    probability. ``block_size`` only affects how work is split: a task compares about twice that many documents at once.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_hashes: int = 5
    batch_hashes: int = 32
    miss_probability: float = 1e-6
    seed: int = 1
    block_size: int = 256

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1."
            )
        if (
            min(
                self.shingle_words,
                self.bands,
                self.band_hashes,
                self.batch_hashes,
                self.block_size,
            )
            < 1
        ):
            raise ValueError(
                "Counts of words, bands, hashes and rows must be positive."
            )

    @property
    def n_hashes(self) -> int:
        """The number of hashes in a signature."""
        return self.bands * self.band_hashes

    def fewest_matches(self, n_compared: int) -> int:
        """Return the minimum number of matches among ``n_compared`` hashes for a pair to remain a candidate.

        Under a uniform prior, the posterior similarity after ``m`` matches is Beta(m + 1, n_compared - m + 1). Its mass
        above the threshold is the probability of at most ``m`` successes under Binomial(n_compared + 1, threshold).
        """
        trials = n_compared + 1
        log_p = math.log(self.threshold)
        log_q = math.log1p(-self.threshold)
        pmf = [
            math.exp(math.log(math.comb(trials, m)) + m * log_p + (trials - m) * log_q)
            for m in range(n_compared)
        ]
        return int(np.searchsorted(np.cumsum(pmf), self.miss_probability))


def find_near_duplicates(
    docs: DataFrame, options: MinHashOptions = MinHashOptions()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for each row.

    Each document is represented by the 64-bit hashes of its distinct shingles, with A-Z lowercased. A text shorter
    than a shingle forms a single shingle. Documents are linked if their Jaccard similarity meets the threshold.
    Texts without words are never linked, and rows with a null id are never linked and always kept. Rows that share an
    id are linked through any of their texts.
    """
    sketches = stage(
        map_chunks(
            docs.select(
                col("doc_id").cast("long").alias("id"), text_of(docs).alias("text")
            ),
            partial(_compute_signatures, options),
            "id BIGINT, n_shingles BIGINT, fingerprint BINARY, signature BINARY",
        )
    )
    valid_sketches = sketches.where("id IS NOT NULL AND n_shingles > 0")
    distinct_sketches = stage(
        aggregate(
            valid_sketches,
            ["fingerprint", "signature"],
            {"id": "min(id)", "copies": "count(*)"},
        )
    )
    canonical_ids = distinct_sketches.where("copies > 1").selectExpr(
        "fingerprint", "id AS original"
    )
    hot_keys = HotKeys.from_sizes(distinct_sketches, ["fingerprint"], "copies")
    exact_links = hot_keys.join(valid_sketches, canonical_ids, ["id"]).select(
        "id", "original"
    )

    texts = select_texts_with_id(docs)
    signatures = distinct_sketches.select("id", "signature")
    buckets = find_shared_buckets(_band_keys(signatures, options))
    groups = connected_components(
        _find_duplicate_links(
            build_leader_tiles(buckets, signatures, options.block_size), texts, options
        )
    )
    tiles = build_cross_group_tiles(
        buckets, groups.toDF("id", "group_id"), signatures, options.block_size
    )
    components = connected_components(
        exact_links.union(groups).union(_find_duplicate_links(tiles, texts, options))
    )
    return sketches.join(components.toDF("id", "root"), "id", "left").selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(root, id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, options: MinHashOptions = MinHashOptions()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_near_duplicates` marks as kept, deduplicated by id.

    Among rows that share an id, one with the greatest text in byte order is kept (null sorts lowest), so the retained
    text is deterministic across runs.
    """
    row_counts = aggregate(
        find_near_duplicates(docs, options), ["doc_id", "kept"], {"n_rows": "count(*)"}
    )
    duplicates = stage(
        row_counts.where("doc_id IS NOT NULL AND (NOT kept OR n_rows > 1)")
    )
    unique_docs = docs.join(
        duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti"
    )
    repeated_ids = duplicates.where("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_id_docs = docs.join(
        repeated_ids, docs["doc_id"] == repeated_ids["doc_id"], "left_semi"
    )
    rank_col = unique_column_name(docs, "place")
    ranked = repeated_id_docs.withColumn(
        rank_col,
        expr("row_number() OVER (PARTITION BY doc_id ORDER BY string(text) DESC)"),
    )
    return unique_docs.union(ranked.where(f"{rank_col} = 1").drop(rank_col))


def _shingle_sets(texts: Sequence[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words.of(texts, fold_case=True)
    shingles = hash_rows(windows(words.hashes, shingle_words))
    shingle_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start < shingle_words:
            shingle_sets.append(
                hash_rows(windows(words.hashes[start:end], max(end - start, 1)))
            )
        else:
            ordered = np.sort(shingles[start : end - shingle_words + 1])
            shingle_sets.append(
                np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
            )
    return shingle_sets


def _compute_signatures(
    options: MinHashOptions, chunk: pa.RecordBatch
) -> Iterator[Columns]:
    """Compute the MinHash signature and shingle set fingerprint of each text.

    Each hash function is a multiplicative permutation of the odd 32-bit integers. 16 bits of each minimum are stored.
    """
    shingle_sets = _shingle_sets(raw_texts(chunk), options.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    values = np.concatenate(shingle_sets).astype(np.uint32) | 1
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    multipliers = (
        np.random.default_rng(options.seed).integers(
            2**32, size=options.n_hashes, dtype=np.uint32
        )
        | 1
    )
    min_hashes = np.zeros((len(shingle_sets), options.n_hashes), np.uint32)
    permuted = np.empty_like(values)
    min_hashes[sizes > 0] = np.column_stack(
        [
            np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
            for multiplier in multipliers
        ]
    )
    yield {
        "id": chunk["id"],
        "n_shingles": sizes,
        "fingerprint": [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
        ],
        "signature": pack_binary_column(
            (min_hashes >> 1).astype(np.uint16),
            np.full(len(shingle_sets), options.n_hashes),
        ),
    }


def _band_keys(signatures: DataFrame, options: MinHashOptions) -> DataFrame:
    band_bytes = 2 * options.band_hashes
    banded = signatures.selectExpr(
        "*", f"explode(sequence(0, {options.bands - 1})) AS band"
    )
    band_expr = f"substring(signature, band * {band_bytes} + 1, {band_bytes})"
    return banded.selectExpr("id", "band", f"xxhash64(band, {band_expr}) AS bucket")


def _find_duplicate_links(
    tiles: DataFrame, texts: DataFrame, options: MinHashOptions
) -> DataFrame:
    """Return enough verified links to connect all groups that have a similar pair in one of the ``tiles``."""
    schema = (
        "bucket BIGINT, tile BIGINT, id BIGINT, group_id BIGINT, partners ARRAY<BIGINT>"
    )
    candidates = stage(map_tiles(tiles, partial(_prune_candidates, options), schema))
    with_texts = candidates.join(prefilter_by_ids(texts, candidates).distinct(), "id")
    return map_groups(
        with_texts, TILE_KEY, partial(_verify_candidates, options), "a BIGINT, b BIGINT"
    )


def filter_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_matches: dict[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that meet ``min_matches`` at each signature prefix length, pruning the others early."""
    matches = np.zeros(len(left), np.int64)
    for start, end in pairwise([0, *min_matches]):
        batch = signatures[:, start:end]
        matches += np.count_nonzero(batch[left] == batch[right], axis=1)
        keep_mask = matches >= min_matches[end]
        left = left[keep_mask]
        right = right[keep_mask]
        matches = matches[keep_mask]
    return left, right


def _prune_candidates(
    options: MinHashOptions, chunk: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield the rows of the candidate pairs that pass pruning. Each pair is listed once, in its first matching band."""
    signatures = unpack_binary_column(chunk["signature"], np.uint16)[0].reshape(
        len(chunk), -1
    )
    bands = signatures.reshape(len(chunk), options.bands, -1)
    batch_ends = [
        *range(options.batch_hashes, options.n_hashes, options.batch_hashes),
        options.n_hashes,
    ]
    min_matches = {end: options.fewest_matches(end) for end in batch_ends}
    n_partners = np.zeros(len(chunk), np.int64)
    partners = []
    for pairs in iter_tile_pairs(chunk):
        left, right = filter_candidate_pairs(signatures, *pairs, min_matches)
        if "band" in chunk.schema.names:
            is_first_band = (bands[left] == bands[right]).all(axis=2).argmax(
                axis=1
            ) == chunk["band"].to_numpy()[left]
            left = left[is_first_band]
            right = right[is_first_band]
        n_partners += np.bincount(left, minlength=len(chunk))
        partners.append(right)
    right = np.concatenate(partners)
    candidate_rows = np.union1d(np.flatnonzero(n_partners), right)
    yield {
        **{
            name: chunk[name].take(candidate_rows)
            for name in (*TILE_KEY, "id", "group_id")
        },
        "partners": pa.ListArray.from_arrays(
            lengths_to_offsets(n_partners[candidate_rows]), chunk["id"].take(right)
        ),
    }


def _verify_candidates(
    options: MinHashOptions, chunk: pa.RecordBatch
) -> Iterator[Columns]:
    """Verify candidate pairs by exact Jaccard similarity, using union-find to skip pairs that are already connected."""
    threshold = Fraction(str(options.threshold))
    ids = chunk["id"].to_pylist()
    groups = chunk["group_id"].to_pylist()
    group_by_id = dict(zip(ids, groups))
    parent = dict(zip(groups, groups))
    shingle_sets = defaultdict(dict)
    for batch in text_chunks([chunk]):
        texts = raw_texts(batch)
        for doc_id, text, shingles in zip(
            batch["id"].to_pylist(), texts, _shingle_sets(texts, options.shingle_words)
        ):
            shingle_sets[doc_id][xxhash.xxh3_128_digest(text)] = shingles

    def find_root(doc_id: int) -> int:
        group = group_by_id[doc_id]
        while parent[group] != group:
            parent[group] = parent[parent[group]]
            group = parent[group]
        return group

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        n_shared = int(
            np.count_nonzero(
                right.take(np.searchsorted(right, left), mode="clip") == left
            )
        )
        return (
            n_shared * threshold.denominator
            >= (len(left) + len(right) - n_shared) * threshold.numerator
        )

    links = []
    for doc_id, partners in zip(ids, chunk["partners"]):
        for partner_id in partners.values.to_numpy().tolist():
            roots = find_root(doc_id), find_root(partner_id)
            if roots[0] != roots[1] and any(
                is_similar(a, b)
                for a in shingle_sets[doc_id].values()
                for b in shingle_sets[partner_id].values()
            ):
                parent[max(roots)] = min(roots)
                links.append(roots)
    yield {"a": [link[0] for link in links], "b": [link[1] for link in links]}
