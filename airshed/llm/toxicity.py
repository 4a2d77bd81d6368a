"""Toxicity classification by compression distance to a toxic and an ordinary (non-toxic) zstandard dictionary.

Each text is split into windows, and each window is compressed with both dictionaries. A window is a *hit* if the toxic
dictionary reduces its compressed size by a large enough fraction relative to the ordinary one. Logistic regression
maps the hit and window counts to a probability.

Toxic documents consist mostly of ordinary words, so dictionaries based on per-class frequency alone would be similar.
The toxic dictionary is therefore built from windows that are significantly overrepresented in toxic documents. The
threshold and regression weights are calibrated on out-of-fold scores for all labelled rows.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from statistics import median_low

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from airshed.llm.joins import fits_broadcast, select_texts_with_id, text_of
from airshed.llm.minhash import MinHashOptions, find_near_duplicates
from airshed.llm.tasks import (
    Columns,
    BoundedCache,
    add_columns,
    map_chunks,
    map_partitions,
    raw_texts,
    share,
    text_chunks,
)
from airshed.operators.frames import aggregate
from airshed.sources.scratch import stage

FOLDS = 4
# Number of quantisation levels for compression savings. Each level is a candidate threshold.
LEVELS = 10
WINDOW_CACHE_SIZE = 1_000_000
# Longer windows, such as encoded images, would use too much dictionary space. They are still scored normally.
MAX_ENTRY_BYTES = 1024

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# zstandard skips match search near the end of its input, and stores barely compressible input uncompressed.
_WINDOW_PADDING = bytes(24)
_NEAR_DUPLICATE_OPTIONS = MinHashOptions(shingle_words=2)
_RIDGE_PENALTY = 0.1
_MAX_BUFFERED_WINDOWS = 1_500_000


@dataclass(frozen=True)
class ToxicityOptions:
    """Dictionary training options.

    Short windows work best, as surrounding words dilute the savings from a single abusive word. The toxic dictionary
    only accepts windows at least ``min_lift`` times as frequent in toxic documents, with a G-test statistic of at least
    ``min_evidence``.
    """

    window_words: int = 1
    dictionary_bytes: int = 2**15
    min_lift: float = 8.0
    min_evidence: float = 12.0


class Dictionaries:
    """Two raw-content zstandard dictionaries, each a sequence of windows ordered from most to least useful."""

    def __init__(
        self,
        toxic: Sequence[bytes],
        ordinary: Sequence[bytes],
        window_words: int,
        cache_size: int,
    ) -> None:
        self.toxic = toxic
        self.ordinary = ordinary
        self.window_words = window_words
        self.memory = cache_size

    def __reduce__(self) -> tuple:
        return Dictionaries, (self.toxic, self.ordinary, self.window_words, self.memory)

    def hits(self, text: bytes) -> np.ndarray:
        """Count the windows at or above each level from 0 to ``LEVELS``. Index 0 is the total window count."""
        levels = bytes(
            map(self._levels.__getitem__, _split_into_windows(text, self.window_words))
        )
        return np.cumsum(
            np.bincount(np.frombuffer(levels, np.uint8), minlength=LEVELS + 1)[::-1]
        )[::-1]

    @cached_property
    def _levels(self) -> BoundedCache:
        """Cached savings level per window, from 0 (none) to ``LEVELS`` (as small as a toxic dictionary entry)."""
        compress_toxic = _build_compressor(self.toxic).compress
        compress_ordinary = _build_compressor(self.ordinary).compress
        overhead = median_low(
            [len(compress_toxic(_pad_window(window))) for window in self.toxic] or [0]
        )

        def compute_level(window: bytes) -> int:
            data = _pad_window(window)
            ordinary_size = len(compress_ordinary(data))
            saved_bytes = ordinary_size - len(compress_toxic(data))
            return (
                LEVELS * saved_bytes // max(ordinary_size - overhead, saved_bytes)
                if saved_bytes > 0
                else 0
            )

        return BoundedCache(compute_level, self.memory)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the dictionaries, the hit threshold ``level`` and the logistic regression ``weights``."""

    dictionaries: Dictionaries
    level: int
    weights: np.ndarray

    def predict(self, chunk: pa.RecordBatch) -> Columns:
        """Compute the columns that :func:`score_toxicity` adds."""
        hits = np.array([self.dictionaries.hits(text) for text in raw_texts(chunk)])
        n_windows = hits[:, 0]
        n_hits = hits[:, self.level]
        score = np.where(
            n_windows > 0, _sigmoid(_features(n_hits, n_windows) @ self.weights), 0
        )
        return {
            "score": score,
            "predicted": (score >= 0.5).astype(np.int32),
            "n_windows": n_windows,
            "n_hits": n_hits,
        }


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, options: ToxicityOptions = ToxicityOptions()
) -> ToxicityModel:
    """Fit a model on all ``docs`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Conflicting labels resolve to toxic. Toxic near-duplicates are deduplicated, since any rare word they share would
    otherwise be learned as abusive. Repeated rows count once per occurrence. Without labelled text, all scores are 0.
    """
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS id", "int(toxic) AS toxic"
    ).where("toxic IN (0, 1)")
    valid_labels = stage(aggregate(valid_labels, ["id"], {"toxic": "max(toxic)"}))
    toxic_docs = _join_texts(valid_labels.where("toxic = 1"), docs).withColumnRenamed(
        "id", "doc_id"
    )
    duplicate_ids = (
        find_near_duplicates(toxic_docs, _NEAR_DUPLICATE_OPTIONS)
        .where("NOT kept")
        .selectExpr("doc_id AS id")
    )
    examples = _join_texts(
        stage(valid_labels.join(duplicate_ids, "id", "left_anti")), docs
    )
    # Assign folds by text hash so that exact duplicates cannot leak between training and held-out folds.
    examples = examples.selectExpr(
        "text", "toxic", f"int(pmod(xxhash64(text), {FOLDS})) AS fold"
    )
    *fold_dictionaries, final_dictionaries = _train_dictionaries(examples, options)
    return ToxicityModel(final_dictionaries, *_calibrate(examples, fold_dictionaries))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5), ``n_windows`` and ``n_hits``.

    Reads only ``text``, without truncation, and needs no shuffle. A text that is null or has no words scores 0.
    """
    broadcast_model = share(docs.sparkSession, model)
    schema = "score DOUBLE, predicted INT, n_windows BIGINT, n_hits BIGINT"
    return add_columns(
        docs,
        {"text": text_of(docs)},
        lambda chunk: broadcast_model.value.predict(chunk),
        schema,
    )


def _join_texts(labels: DataFrame, docs: DataFrame) -> DataFrame:
    return select_texts_with_id(docs).join(
        broadcast(labels) if fits_broadcast(labels) else labels, "id"
    )


def _split_into_windows(text: bytes, size: int) -> list[bytes]:
    words = (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_PUNCTUATION_TO_SPACE)
        .split()
    )
    return (
        words
        if size == 1
        else [
            b" ".join(words[start : start + size])
            for start in range(0, len(words), size)
        ]
    )


def _pad_window(window: bytes) -> bytes:
    return b" %b %b" % (window, _WINDOW_PADDING)


def _build_compressor(windows: Sequence[bytes]) -> zstandard.ZstdCompressor:
    """Build a compressor whose dictionary has the most useful windows last, where match offsets are smallest."""
    content = b"".join(b"\n %b " % window for window in reversed(windows)) + b"\n" * 16
    params = zstandard.ZstdCompressionParameters.from_level(
        6,
        dict_size=len(content),
        min_match=4,
        search_log=8,
        strategy=zstandard.STRATEGY_LAZY,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _count_windows(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield partial document frequencies for each window, with one column per (label, fold) ``cell``."""
    pending = []

    def flush() -> Columns:
        windows, cells = zip(*pending)
        encoded = pa.concat_arrays(windows).dictionary_encode()
        counts = np.zeros((len(encoded.dictionary), 2 * FOLDS), np.int32)
        np.add.at(
            counts.ravel(),
            encoded.indices.to_numpy() * (2 * FOLDS) + np.concatenate(cells),
            np.int32(1),
        )
        pending.clear()
        return {
            "window": encoded.dictionary,
            **{f"n_{cell}": column for cell, column in enumerate(counts.T)},
        }

    for chunk in text_chunks(batches):
        doc_windows = pa.array(
            [set(_split_into_windows(text, size)) for text in raw_texts(chunk)],
            pa.list_(pa.binary()),
        )
        cell = chunk["toxic"].to_numpy() * FOLDS + chunk["fold"].to_numpy()
        pending.append(
            (doc_windows.flatten(), cell[pc.list_parent_indices(doc_windows)])
        )
        if sum(len(cells) for _, cells in pending) > _MAX_BUFFERED_WINDOWS:
            yield flush()
    if pending:
        yield flush()


def _train_dictionaries(
    examples: DataFrame, options: ToxicityOptions
) -> list[Dictionaries]:
    """Train one dictionary pair per held-out fold, followed by a final pair on all folds."""
    count_cols = [f"n_{cell}" for cell in range(2 * FOLDS)]
    schema = ", ".join(["window BINARY", *(f"{name} INT" for name in count_cols)])
    partial_counts = map_partitions(
        examples, partial(_count_windows, options.window_words), schema
    )
    sum_exprs = {name: f"sum({name})" for name in count_cols}
    counts = stage(aggregate(partial_counts, ["window"], sum_exprs))
    totals = np.reshape(
        counts.selectExpr(
            *(f"coalesce({expr}, 0)" for expr in sum_exprs.values())
        ).first(),
        (2, FOLDS),
    )

    # Each entry takes at least four bytes, which bounds the number of candidates worth collecting.
    eligible_df = counts.where(f"length(window) <= {MAX_ENTRY_BYTES}")
    n_ordinary, n_toxic = (
        F.expr(" + ".join(cols)) for cols in (count_cols[:FOLDS], count_cols[FOLDS:])
    )
    toxic_excess = n_toxic - n_ordinary * (
        options.min_lift / 2 * float(totals[1].sum() / max(totals[0].sum(), 1))
    )
    candidates = {
        bytes(window): row
        for score in (n_ordinary, toxic_excess)
        for window, *row in eligible_df.orderBy(score.desc(), "window").take(
            options.dictionary_bytes // 4
        )
    }
    windows = sorted(candidates)
    doc_freqs = np.reshape([candidates[window] for window in windows], (-1, 2, FOLDS))
    return [
        _choose_entries(
            windows,
            doc_freqs[:, :, train_mask].sum(axis=2),
            totals[:, train_mask].sum(axis=1),
            options,
            all(train_mask),
        )
        for train_mask in (
            np.arange(FOLDS) != held_out_fold for held_out_fold in range(FOLDS + 1)
        )
    ]


def _choose_entries(
    windows: Sequence[bytes],
    counts: np.ndarray,
    totals: np.ndarray,
    options: ToxicityOptions,
    is_final: bool,
) -> Dictionaries:
    """Select dictionary entries. ``totals`` and each window's row in ``counts`` are (ordinary, toxic) pairs."""
    rates = counts / np.maximum(totals, 1)
    pooled_rates = counts.sum(axis=1, keepdims=True) / max(totals.sum(), 1)
    g_stat = 2 * (
        counts
        * np.log(
            np.divide(rates, pooled_rates, out=np.ones_like(rates), where=counts > 0)
        )
    ).sum(axis=1)
    is_toxic = (rates[:, 1] >= options.min_lift * rates[:, 0]) & (
        g_stat >= options.min_evidence
    )

    def select_top(scores: np.ndarray) -> list[bytes]:
        ranked = [
            windows[row]
            for row in np.argsort(-scores, kind="stable")
            if scores[row] > 0
        ]
        return ranked[
            : np.searchsorted(
                np.cumsum([len(window) + 3 for window in ranked]),
                options.dictionary_bytes,
            )
        ]

    cache_size = WINDOW_CACHE_SIZE if is_final else WINDOW_CACHE_SIZE // FOLDS
    return Dictionaries(
        select_top(g_stat * is_toxic),
        select_top(counts[:, 0] * ~is_toxic),
        options.window_words,
        cache_size,
    )


def _features(n_hits: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
    """Build the feature matrix, rounded to bound the number of distinct rows regardless of corpus size."""
    return np.column_stack(
        [np.ones(len(n_hits)), np.log1p(n_hits), np.log1p(n_windows)]
    ).round(1)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _calibrate(
    examples: DataFrame, fold_dictionaries: Sequence[Dictionaries]
) -> tuple[int, np.ndarray]:
    """Return the threshold level with the lowest log loss and its logistic regression weights."""
    broadcast_dictionaries = share(examples.sparkSession, fold_dictionaries)

    def extract_features(chunk: pa.RecordBatch) -> Iterator[Columns]:
        texts = zip(chunk["fold"].to_pylist(), raw_texts(chunk))
        hits = np.array(
            [broadcast_dictionaries.value[fold].hits(text) for fold, text in texts]
        )
        toxic = chunk["toxic"].filter(hits[:, 0] > 0)
        hits = hits[hits[:, 0] > 0]
        for level in range(1, LEVELS + 1):
            _, log_hits, log_windows = _features(hits[:, level], hits[:, 0]).T
            yield {
                "level": np.full(len(hits), level),
                "hits": log_hits,
                "windows": log_windows,
                "toxic": toxic,
            }

    features_df = map_chunks(
        examples, extract_features, "level INT, hits DOUBLE, windows DOUBLE, toxic INT"
    )
    counts_df = aggregate(
        features_df,
        ["level", "hits", "windows"],
        {"n_toxic": "sum(toxic)", "n_all": "count(*)"},
    )
    table = np.reshape(sorted(counts_df.collect()), (-1, 5))
    if not len(table):
        return LEVELS, np.array([-np.inf, 0, 0])
    fits = {
        level: _fit_logistic_regression(*table[table[:, 0] == level, 1:].T)
        for level in range(LEVELS, 0, -1)
    }
    best_level = min(fits, key=lambda level: fits[level][0])
    return best_level, fits[best_level][1]


def _fit_logistic_regression(
    log_hits: np.ndarray,
    log_windows: np.ndarray,
    n_toxic: np.ndarray,
    n_all: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Fit a ridge logistic regression to grouped counts by Newton's method. Return the log loss and weights."""
    features = np.column_stack([np.ones(len(log_hits)), log_hits, log_windows])
    weights = np.zeros(3)
    for _ in range(50):
        probs = _sigmoid(features @ weights)
        hessian = (
            features.T * (n_all * probs * (1 - probs))
        ) @ features + _RIDGE_PENALTY * np.eye(3)
        step = np.linalg.solve(
            hessian, features.T @ (n_toxic - n_all * probs) - _RIDGE_PENALTY * weights
        )
        weights += step / max(1, np.abs(step).max())
    logits = features @ weights
    return float((n_all * np.logaddexp(0, logits) - n_toxic * logits).sum()), weights
