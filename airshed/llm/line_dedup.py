"""Line-level deduplication of boilerplate shared by many documents, such as menus, notices and signatures.

Each task adds its lines to a pair of Bloom filters, seen-once and seen-twice. The filters are merged by range on the
executors, and the seen-twice filter is broadcast. Only the candidate lines that match it are shuffled, as SHA-256
digests, to be counted exactly and assigned to their first document. Bloom filters have no false negatives, so the
filter size does not affect the result.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
)

from airshed.llm.bloom import FILTER_WORD_DTYPE, DuplicateBloomFilter, may_contain
from airshed.llm.hot_keys import HotKeys
from airshed.llm.joins import (
    left_join_as_struct,
    text_of,
    unique_column_name,
    version_key,
    select_versioned_texts,
)
from airshed.llm.tasks import (
    Columns,
    map_chunks,
    map_partitions,
    raw_texts,
    share,
    text_chunks,
)
from airshed.operators.frames import aggregate, get_num_partitions
from airshed.sources.scratch import stage

# Gives a false positive rate of about 1% for unique lines.
FILTER_BITS_PER_LINE = 12
MAX_FILTER_RANGES = 1024


@dataclass(frozen=True)
class LineRules:
    """Configuration for line deduplication.

    A line's *key* is the line with surrounding ASCII whitespace stripped and A-Z lowercased. A key of at least
    ``min_chars`` code points that occurs in ``min_documents`` or more documents is kept only in the first one: the
    document with the smallest id, or the largest if ``newest_first``. ``max_filter_bytes`` caps the size of each Bloom
    filter; a corpus that needs more produces more false positives and a larger shuffle.
    """

    min_chars: int = 40
    min_documents: int = 5
    newest_first: bool = False
    max_filter_bytes: int = 2**27

    def __post_init__(self) -> None:
        if self.min_documents < 2:
            raise ValueError("A repeated line is in at least two documents.")


def drop_repeated_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Remove repeated lines from each row's ``text``, adding ``n_lines`` (the original count) and ``n_dropped``.

    Lines are split on line feeds. An empty or null text counts as one empty line and is left unchanged, as is a row
    with a null id. The first document keeps every occurrence of a repeated key; all other documents keep none.
    """
    texts = select_versioned_texts(docs)
    duplicate_filter = share(
        docs.sparkSession, build_duplicate_filter(texts.select("text"), rules)
    )
    schema = "id BIGINT, version BIGINT, digest BINARY, lines ARRAY<INT>"
    candidates = stage(
        map_chunks(
            texts,
            partial(_find_candidate_lines, duplicate_filter, rules.min_chars),
            schema,
        )
    )
    agg_exprs = {
        "n_documents": "count(DISTINCT id)",
        "owner": "max(id)" if rules.newest_first else "min(id)",
    }
    common_lines = stage(
        aggregate(candidates, ["digest"], agg_exprs).where(
            f"n_documents >= {rules.min_documents}"
        )
    )
    duplicates = (
        HotKeys.from_sizes(common_lines, ["digest"], "n_documents")
        .join(candidates, common_lines, ["id"])
        .where("id != owner")
    )
    return _remove_lines(
        docs,
        aggregate(
            duplicates, ["id", "version"], {"lines": "flatten(collect_set(lines))"}
        ),
    )


def build_duplicate_filter(texts: DataFrame, rules: LineRules) -> np.ndarray:
    """Build a Bloom filter, as 64-bit words, containing the hash of every key that occurs in two or more rows."""
    newline_count_expr = r"octet_length(text) - octet_length(replace(text, '\n', ''))"
    (n_lines,) = texts.selectExpr(f"coalesce(sum({newline_count_expr} + 1), 0)").first()
    target_words = max(
        1,
        min(
            math.ceil(n_lines * FILTER_BITS_PER_LINE / 64), rules.max_filter_bytes // 8
        ),
    )
    n_ranges = min(get_num_partitions(texts, 1), MAX_FILTER_RANGES, target_words)
    range_size = target_words // n_ranges

    def build_partial_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        filters = DuplicateBloomFilter(n_ranges * range_size)
        for chunk in text_chunks(batches):
            filters.add(
                hash_keys(
                    [
                        key
                        for text in raw_texts(chunk)
                        for key in _extract_line_keys(text, rules.min_chars)
                    ]
                )
            )
        for range_id in range(n_ranges):
            if len(
                words := filters.used_words(
                    range_id * range_size, (range_id + 1) * range_size
                )
            ):
                yield {"part": [range_id], "words": [words.tobytes()]}

    def merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        filters_by_range = defaultdict(lambda: DuplicateBloomFilter(range_size))
        for batch in batches:
            for range_id, words in zip(batch["part"].to_pylist(), batch["words"]):
                filters_by_range[range_id].merge(
                    np.frombuffer(words.as_buffer(), FILTER_WORD_DTYPE)
                )
        yield {
            "part": list(filters_by_range),
            "words": [filters.twice.tobytes() for filters in filters_by_range.values()],
        }

    schema = "part INT, words BINARY"
    merged = map_partitions(
        map_partitions(texts, build_partial_filters, schema).repartitionById(
            n_ranges, "part"
        ),
        merge_filters,
        schema,
    )
    duplicate_filter = np.zeros((n_ranges, range_size), np.uint64)
    for range_id, words in merged.collect():
        duplicate_filter[range_id] = np.frombuffer(words, np.uint64)
    return duplicate_filter.ravel()


def hash_keys(keys: list[bytes]) -> np.ndarray:
    """Hash line keys to the 64-bit values used by the Bloom filters."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def _extract_line_keys(text: bytes, min_chars: int) -> dict[bytes, list[int]]:
    """Map each line key of at least ``min_chars`` code points to the line numbers where it occurs."""
    lines_by_key = defaultdict(list)
    for line_number, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
        if len(key.decode(errors="replace")) >= min_chars:
            lines_by_key[key].append(line_number)
    return lines_by_key


def _find_candidate_lines(
    twice: Broadcast, min_chars: int, chunk: pa.RecordBatch
) -> Iterator[Columns]:
    entries = [
        (row, *entry)
        for row, text in enumerate(raw_texts(chunk))
        for entry in _extract_line_keys(text, min_chars).items()
    ]
    if candidates := list(
        compress(
            entries, may_contain(twice.value, hash_keys([key for _, key, _ in entries]))
        )
    ):
        rows, keys, line_numbers = map(list, zip(*candidates))
        yield {
            "id": chunk["id"].take(rows),
            "version": chunk["version"].take(rows),
            "digest": [hashlib.sha256(key).digest() for key in keys],
            "lines": line_numbers,
        }


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    joined, match_col = left_join_as_struct(docs, lines_to_drop, version_key(docs))
    lines_col = unique_column_name(joined, "lines")
    drop_indices = col(match_col)["lines"]
    lines = col(lines_col)
    retained_lines = transform(
        array_except(sequence(lit(0), size(lines) - 1), drop_indices),
        lambda index: lines[index],
    )
    output_columns = {
        "text": when(
            drop_indices.isNull() | text_of(docs).isNull(), text_of(docs)
        ).otherwise(array_join(retained_lines, "\n")),
        "n_lines": size(lines).cast("long"),
        "n_dropped": coalesce(array_size(drop_indices), lit(0)).cast("long"),
    }
    with_lines = joined.withColumn(
        lines_col, split(coalesce(text_of(docs), lit("")), "\n")
    )
    return with_lines.withColumns(output_columns).drop(match_col, lines_col)
