"""Deduplication of long repeated passages using a sparse suffix array.

Suffixes are sampled only at minimisers (:mod:`airshed.llm.suffixes`), about one in eighteen words. A suffix with a
unique seed cannot match and is discarded. The rest are shuffled by seed with the minimum context needed, sorted by
Spark and compared with their neighbours, and the matches are extended in both directions. Overlapping matches are then
merged into passages of any length.

A skewed seed is split into blocks that are sorted separately. Each block emits one hash per distinct window, and a
second shuffle finds the windows shared across blocks, so no match is lost.
"""

import math
import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airshed.llm.arrays import pack_binary_column, run_offsets, unpack_binary_column
from airshed.llm.hot_keys import HotKeys
from airshed.llm.joins import (
    left_join_as_struct,
    prefilter_by_ids,
    text_of,
    version_key,
    select_versioned_texts,
)
from airshed.llm.suffixes import Anchors, SortedSuffixes
from airshed.llm.tasks import (
    Columns,
    add_columns,
    map_chunks,
    map_groups,
    map_partitions,
    numpy_columns,
    raw_texts,
)
from airshed.llm.words import Words
from airshed.operators.frames import aggregate, get_num_partitions
from airshed.sources.scratch import stage

WINDOWS_PER_SHARD = 1_000_000

_WINDOW_DTYPE = np.dtype(
    [
        ("seed", "<i8"),
        ("hash", "<u8"),
        ("id", "<i8"),
        ("version", "<i8"),
        ("start", "<i4"),
        ("end", "<i4"),
    ]
)
_MATCH_SCHEMA = "id BIGINT, version BIGINT, start INT, end INT, is_first BOOLEAN"
_SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"
_WORD_PATTERN = re.compile(rb"(\S+)")


def drop_repeated_passages(
    docs: DataFrame, min_words: int = 50, block_size: int = 512
) -> DataFrame:
    """Remove all but the first occurrence of each repeated passage from ``text``, keeping every row.

    ``repeated_spans`` covers exactly the words in any window of ``min_words`` words that occurs more than once in the
    corpus, including within one document. ``removed_spans`` covers the removed windows: those with an earlier
    occurrence, ordered by id and then position. Spans are zero-based word offsets with an exclusive ``end``. Words are
    compared by hash, case-sensitively and ignoring the whitespace between them. Whitespace around a removed span is
    preserved. Rows without a text or an id are unchanged and have no spans. ``block_size`` only affects how work is
    split.
    """
    if min(min_words, block_size) < 1:
        raise ValueError("The passage length and the block size must be positive.")
    matches = _find_repeated_spans(select_versioned_texts(docs), min_words, block_size)
    matches_by_doc = aggregate(
        matches,
        ["id", "version"],
        {"matches": "collect_set(struct(start, end, is_first))"},
    )
    joined, match_col = left_join_as_struct(docs, matches_by_doc, version_key(docs))
    inputs = {"text": text_of(docs), "matches": col(match_col)["matches"]}
    return add_columns(
        joined,
        inputs,
        _remove_passages,
        f"text STRING, repeated_spans {_SPANS_TYPE}, removed_spans {_SPANS_TYPE}",
    ).drop(match_col)


def _find_repeated_spans(
    texts: DataFrame, min_words: int, block_size: int
) -> DataFrame:
    """Return spans covering all repeated windows. Spans with ``is_first`` false cover the later occurrences."""
    schema = "id BIGINT, version BIGINT, seeds ARRAY<BIGINT>"
    seed_lists = stage(
        map_chunks(texts, partial(_list_seeds, min_words), schema).distinct()
    )
    seeds = seed_lists.selectExpr(
        "id", "version", "posexplode(seeds) AS (number, seed)"
    )
    seed_counts = stage(
        aggregate(seeds, ["seed"], {"size": "count(*)"}).where("size > 1")
    )
    (n_split_suffixes,) = (
        seed_counts.where(f"size > {block_size}")
        .selectExpr("coalesce(sum(size), 0)")
        .first()
    )
    n_shards = max(
        get_num_partitions(texts, 1),
        math.ceil(n_split_suffixes * min_words / WINDOWS_PER_SHARD),
    )

    # Skewed seeds are salted across blocks. Block 0 holds all suffixes of a seed that is not split.
    block_expr = f"if(size > {block_size}, 1 + pmod(xxhash64(id, version, number), ceil(size / {block_size})), 0)"
    repeated_seeds = HotKeys.from_sizes(seed_counts, ["seed"], "size").join(
        seeds, seed_counts.hint("shuffle_hash"), ["id", "number"]
    )
    block_assignments = repeated_seeds.selectExpr(
        "id", "version", "number", f"{block_expr} AS block"
    )
    anchors_by_doc = stage(
        aggregate(
            block_assignments,
            ["id", "version"],
            {"wanted": "collect_list(struct(number, block))"},
        )
    )
    candidate_docs = (
        prefilter_by_ids(texts, anchors_by_doc)
        .dropDuplicates(["id", "version"])
        .join(anchors_by_doc, ["id", "version"])
    )
    schema = "seed BIGINT, block BIGINT, id BIGINT, version BIGINT, position INT, suffix BINARY, before BINARY"
    suffixes = map_chunks(candidate_docs, partial(_copy_suffixes, min_words), schema)

    match_blocks = partial(_match_within_blocks, min_words, n_shards)
    schema = f"{_MATCH_SCHEMA}, shard INT, windows BINARY"
    block_results = stage(
        map_groups(suffixes, ["seed", "block"], match_blocks, schema, order=["suffix"])
    )
    shards = (
        block_results.where("shard IS NOT NULL")
        .repartitionById(n_shards, "shard")
        .select("windows")
    )
    return (
        block_results.where("shard IS NULL")
        .drop("shard", "windows")
        .union(map_partitions(shards, _match_across_blocks, _MATCH_SCHEMA))
    )


def _list_seeds(min_words: int, chunk: pa.RecordBatch) -> Iterator[Columns]:
    anchors = Anchors.of(Words.of(raw_texts(chunk)), min_words)
    offsets = np.searchsorted(anchors.row, np.arange(len(chunk) + 1))
    yield {
        "id": chunk["id"],
        "version": chunk["version"],
        "seeds": pa.ListArray.from_arrays(offsets, anchors.seed),
    }


def _copy_suffixes(min_words: int, chunk: pa.RecordBatch) -> Iterator[Columns]:
    anchors = Anchors.of(Words.of(raw_texts(chunk)), min_words)
    requested = chunk["wanted"].flatten()
    rows = np.repeat(np.arange(len(chunk)), chunk["wanted"].value_lengths())
    anchor_indices = (
        np.searchsorted(anchors.row, rows) + requested.field("number").to_numpy()
    )
    yield {
        "seed": anchors.seed[anchor_indices],
        "block": requested.field("block"),
        "id": chunk["id"].take(rows),
        "version": chunk["version"].take(rows),
        "position": anchors.position[anchor_indices],
        **anchors.contexts(anchor_indices),
    }


def _match_within_blocks(
    min_words: int, n_shards: int, chunk: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield the matches within each block, then the distinct windows of each split seed's blocks, grouped by shard."""
    seed, block, ids, version, position = numpy_columns(
        chunk, "seed", "block", "id", "version", "position"
    )
    suffixes = SortedSuffixes.of(chunk, run_offsets(seed, block)[:-1], min_words)
    # All windows of a suffix overlap, so they merge into one span for first occurrences and one for later occurrences.
    starts = np.zeros((2, len(chunk)), np.int32)
    ends = np.zeros((2, len(chunk)), np.int32)
    window_batches = []
    for anchor_offset, rows, keys in suffixes.equal_windows(
        np.lexsort((position, version, ids))
    ):
        _, first_indices, inverse, counts = np.unique(
            keys, return_index=True, return_inverse=True, return_counts=True
        )
        repeated = np.flatnonzero(counts[inverse] > 1)
        span_index = (first_indices[inverse[repeated]] == repeated).astype(int), rows[
            repeated
        ]
        starts[span_index] = position[rows[repeated]] - anchor_offset
        ends[span_index] = np.maximum(ends[span_index], starts[span_index] + min_words)
        split_rows = rows[first_indices][block[rows[first_indices]] > 0]
        locations = (
            ids[split_rows],
            version[split_rows],
            position[split_rows] - anchor_offset,
            position[split_rows] - anchor_offset + min_words,
        )
        window_batches.append(
            np.rec.fromarrays(
                [
                    seed[split_rows],
                    suffixes.window_hashes(split_rows, anchor_offset),
                    *locations,
                ],
                dtype=_WINDOW_DTYPE,
            )
        )
    is_first, rows = span_index = np.nonzero(ends)
    spans = {
        "start": starts[span_index],
        "end": ends[span_index],
        "is_first": is_first > 0,
    }
    yield {"id": ids[rows], "version": version[rows], **spans}

    records = np.concatenate(window_batches)
    shards, counts = np.unique(records["hash"] % n_shards, return_counts=True)
    yield {
        "shard": shards,
        "windows": pack_binary_column(
            records[np.argsort(records["hash"] % n_shards)], counts
        ),
    }


def _match_across_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield the windows in a shard that were emitted by more than one block."""
    records = np.concatenate(
        [
            np.empty(0, _WINDOW_DTYPE),
            *(
                unpack_binary_column(batch["windows"], _WINDOW_DTYPE)[0]
                for batch in batches
            ),
        ]
    )
    records = records[
        np.lexsort([records[name] for name in reversed(_WINDOW_DTYPE.names)])
    ]
    group_offsets = run_offsets(records["seed"], records["hash"])
    repeated = np.flatnonzero(
        np.repeat(np.diff(group_offsets) > 1, np.diff(group_offsets))
    )
    spans = {
        name: records[name][repeated] for name in ("id", "version", "start", "end")
    }
    yield {**spans, "is_first": np.isin(repeated, group_offsets)}


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_word_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    parts = _WORD_PATTERN.split(text)
    for start, end in spans:
        parts[2 * start + 1 : 2 * end] = [b""] * (2 * (end - start) - 1)
    return b"".join(parts)


def _remove_passages(chunk: pa.RecordBatch) -> Columns:
    matches_by_doc = [matches or [] for matches in chunk["matches"].to_pylist()]
    repeated_spans = [
        _merged((span["start"], span["end"]) for span in spans)
        for spans in matches_by_doc
    ]
    removed_spans = [
        _merged((span["start"], span["end"]) for span in spans if not span["is_first"])
        for spans in matches_by_doc
    ]
    texts = chunk["text"].cast(pa.large_binary()).to_pylist()
    cleaned_texts = [
        _remove_word_spans(text, spans) if spans else text
        for text, spans in zip(texts, removed_spans)
    ]
    return {
        "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        "repeated_spans": repeated_spans,
        "removed_spans": removed_spans,
    }
