"""Language identification by minimum cross-entropy under per-language Kneser-Ney character models.

Spark counts the n-grams of all labelled documents. Models trained on 90% of them score a 10% holdout set to calibrate
each language's typical entropy, the rejection threshold above it, and the mapping from entropy margin to confidence.
The final models are fitted on exact counts of all n-grams, and prediction scores every text in full.

Models small enough to broadcast score texts without a shuffle. Larger models stay in Spark tables: entries for the most
frequent n-grams are broadcast and the rest are looked up by join. Both paths give the same entropies up to rounding.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, sha2, struct, unhex

from airshed.llm.arrays import hash_rows, pack_binary_column, unpack_binary_column
from airshed.llm.hot_keys import HotKeys
from airshed.llm.joins import text_of, unique_column_name
from airshed.llm.kneser_ney import (
    HashArray,
    KneserNey,
    Ngrams,
    character_classes,
    factorize_hashes,
)
from airshed.llm.ngram_tables import NgramTables
from airshed.llm.tasks import (
    Columns,
    add_columns,
    map_chunks,
    map_partitions,
    raw_texts,
    share,
    text_chunks,
)
from airshed.operators.frames import aggregate
from airshed.sources.scratch import stage

UNDETERMINED = "und"
# Length in characters at which a text's entropy has twice the variance of a very long text's.
SHORT_TEXT_LENGTH = 100
SHARPNESS_CHOICES = tuple(2.0**power for power in range(-5, 3))

_HOLDOUT_CONDITION = "pmod(xxhash64(text), 10) = 0"
_MAX_BUFFERED_COUNTS = 1_000_000


@dataclass(frozen=True)
class LanguageOptions:
    """Settings for the n-gram order, broadcast size limit and rejection threshold.

    At most ``max_ngrams`` n-grams are broadcast across all languages; the rest are looked up by join. Roughly
    ``false_rejection_rate`` of genuine documents are rejected. A document within ``min_excess_bits`` per character
    of its language's typical entropy is never rejected.
    """

    order: int = 4
    max_ngrams: int = 4_000_000
    false_rejection_rate: float = 0.001
    min_excess_bits: float = 1.5


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted per-language ``models`` and their calibration. Empty ``typical_bits`` disables entropy-based rejection.

    If ``tables`` is set, it holds the full models, and ``models`` holds only the subset for the ``covered`` n-grams.
    """

    order: int
    kinds: np.ndarray
    models: Mapping[str, KneserNey]
    typical_bits: Mapping[str, float] = field(default_factory=dict)
    max_excess_bits: float = np.inf
    sharpness: float = 1.0
    covered: HashArray | None = None
    tables: NgramTables | None = None

    def entropies(self, chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's bits per character under each model, and its length (0 if it has no letters).

        Full models score ``text`` directly. Partial models cannot, so they read the joined ``measured`` column.
        """
        if self.covered is None:
            return self._bits(Ngrams.of(raw_texts(chunk), self.order, self.kinds))
        bits, lengths = chunk["measured"].flatten()
        return bits.flatten().to_numpy().reshape(len(chunk), -1), lengths.to_numpy()

    def split(self, chunk: pa.RecordBatch) -> Iterator[Columns]:
        """Yield each text's partial entropies over the covered n-grams, along with its uncovered n-grams."""
        ngrams = Ngrams.of(raw_texts(chunk), self.order, self.kinds)
        is_covered = self.covered.get(hash_rows(ngrams.distinct), 0) > 0
        bits, lengths = self._bits(ngrams, is_covered)
        offsets, uncovered, weights = ngrams.tally(~is_covered)
        packed = pack_binary_column(
            uncovered, np.full(len(uncovered), self.order)
        ).cast(pa.binary())
        yield {
            "digest": chunk["digest"],
            "bits": list(bits),
            "length": lengths,
            "gram": pa.ListArray.from_arrays(offsets, packed),
            "weight": pa.ListArray.from_arrays(offsets, weights),
        }

    def _bits(
        self, ngrams: Ngrams, mask: np.ndarray | bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        bits = [
            ngrams.means(-np.log2(model.chances(ngrams.distinct)) * mask)
            for model in self.models.values()
        ]
        return np.column_stack(bits), np.diff(ngrams.offsets) * ngrams.has_letter

    def predict(self, chunk: pa.RecordBatch) -> Columns:
        """Compute the prediction columns added by :func:`identify_language`."""
        languages = list(self.models) or [UNDETERMINED]
        bits, lengths = (
            self.entropies(chunk)
            if self.models
            else (np.zeros((len(chunk), 1)), np.zeros(len(chunk)))
        )
        best_idx = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        is_unknown = lengths == 0
        typical_bits = np.array(
            [self.typical_bits.get(lang, np.inf) for lang in languages]
        )
        confidence = np.exp(_log_posterior(bits, lengths, self.sharpness).max(axis=1))
        return {
            "lang_pred": np.where(
                is_unknown, UNDETERMINED, np.array(languages, object)[best_idx]
            ),
            "score": np.where(is_unknown, 0, confidence),
            "cross_entropy": pa.array(min_bits, mask=is_unknown),
            "rejected": is_unknown
            | (
                (min_bits - typical_bits[best_idx]) / _entropy_deviation_scale(lengths)
                > self.max_excess_bits
            ),
        }


def fit_language_identifier(
    docs: DataFrame, options: LanguageOptions = LanguageOptions()
) -> LanguageIdentifier:
    """Fit an identifier on all rows with non-null ``text`` and ``lang``. Rows are not deduplicated."""
    labelled = docs.select(
        docs["lang"].cast("string"), text_of(docs).alias("text")
    ).dropna()
    labelled = labelled.selectExpr("*", f"{_HOLDOUT_CONDITION} AS held_back")
    class_table = character_classes()
    schema = "lang STRING, held_back BOOLEAN, gram BINARY, n BIGINT"
    partial_counts = map_partitions(
        labelled, partial(_count_ngrams, options.order, class_table), schema
    )
    counts = stage(
        aggregate(
            partial_counts,
            ["lang", "gram"],
            {"n_all": "sum(n)", "n_fit": "sum(if(held_back, 0, n))"},
        )
    )
    unfitted = LanguageIdentifier(options.order, class_table, {})
    fitted = _with_models(
        unfitted,
        counts.selectExpr("lang", "gram", "n_fit AS n").where("n > 0"),
        options.max_ngrams,
    )
    calibrated = (
        _calibrate(fitted, labelled.where("held_back"), options)
        if fitted.models
        else fitted
    )
    return _with_models(
        calibrated, counts.selectExpr("lang", "gram", "n_all AS n"), options.max_ngrams
    )


def identify_language(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, its ``cross_entropy`` in bits per character, and ``rejected``.

    Predictions depend only on ``text``. A text is rejected if its entropy is too high even for the best-matching
    language. Ties go to the language that sorts first. If a text is null or has no letters, or the identifier has no
    models, the text is rejected and labelled ``und`` with a score of 0 and a null entropy.
    """
    broadcast = share(docs.sparkSession, replace(identifier, tables=None))
    schema = "lang_pred STRING, score DOUBLE, cross_entropy DOUBLE, rejected BOOLEAN"
    predict = partial(
        add_columns, work=lambda chunk: broadcast.value.predict(chunk), schema=schema
    )
    if identifier.tables is None:
        return predict(docs, {"text": text_of(docs)})
    entropy_col = unique_column_name(docs, "measured")
    return predict(
        _join_entropies(docs, identifier, entropy_col), {"measured": col(entropy_col)}
    ).drop(entropy_col)


def _entropy_deviation_scale(lengths: np.ndarray) -> np.ndarray:
    return np.sqrt(1 + SHORT_TEXT_LENGTH / np.maximum(lengths, 1))


def _log_posterior(
    bits: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Return per-language log posteriors. Logits scale with sqrt(length) because characters are not independent."""
    logits = (
        -sharpness
        * np.sqrt(lengths)[:, None]
        * (bits - bits.min(axis=1, keepdims=True))
    )
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _count_ngrams(
    order: int, kinds: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Count the n-grams in a partition, pre-aggregating across chunks in the Python worker."""
    buffers = defaultdict(list)

    def flush() -> Iterator[Columns]:
        while buffers:
            (lang, is_holdout), parts = buffers.popitem()
            ngrams, counts = map(np.concatenate, zip(*parts))
            unique_idx, codes = factorize_hashes(hash_rows(ngrams))
            yield {
                "lang": pa.repeat(lang, len(unique_idx)),
                "held_back": pa.repeat(is_holdout, len(unique_idx)),
                "gram": pack_binary_column(
                    ngrams[unique_idx], np.full(len(unique_idx), order)
                ),
                "n": np.bincount(codes, counts).astype(np.int64),
            }

    for batch in batches:
        for lang, is_holdout in set(
            zip(batch["lang"].to_pylist(), batch["held_back"].to_pylist())
        ):
            group = batch.filter(
                pc.and_(
                    pc.equal(batch["lang"], lang),
                    pc.equal(batch["held_back"], is_holdout),
                )
            )
            for chunk in text_chunks([group]):
                ngrams = Ngrams.of(raw_texts(chunk), order, kinds)
                buffers[lang, is_holdout].append(
                    (ngrams.distinct, np.bincount(ngrams.kind))
                )
                if (
                    sum(
                        len(counts) for parts in buffers.values() for _, counts in parts
                    )
                    > _MAX_BUFFERED_COUNTS
                ):
                    yield from flush()
    yield from flush()


def _with_models(
    identifier: LanguageIdentifier, counts: DataFrame, max_ngrams: int
) -> LanguageIdentifier:
    """Return a copy of ``identifier`` fitted on ``counts``, keeping at most ``max_ngrams`` n-grams in memory."""
    if counts.count() <= max_ngrams:
        return replace(
            identifier,
            models=_build_models(counts.toArrow()),
            covered=None,
            tables=None,
        )
    tables = NgramTables.fit(counts, identifier.order)
    top_ngrams = stage(
        _select_top_ngrams(
            counts, max_ngrams // counts.select("lang").distinct().count()
        )
    )
    hashes = hash_rows(
        unpack_binary_column(top_ngrams.toArrow()["gram"], "<u4")[0].reshape(
            -1, identifier.order
        )
    )
    covered = HashArray.of(hashes, np.ones(len(hashes)))
    return replace(
        identifier, models=tables.excerpts(top_ngrams), covered=covered, tables=tables
    )


def _select_top_ngrams(counts: DataFrame, limit: int) -> DataFrame:
    """Select at most ``limit`` of the most frequent n-grams, using a cutoff from a histogram of log counts."""
    binned = aggregate(counts, ["gram"], {"band": "floor(16 * log2(sum(n)))"})
    for band, size in sorted(binned.groupBy("band").count().collect(), reverse=True):
        limit -= size
        if limit < 0:
            return binned.where(f"band > {band}").select("gram")
    return binned.select("gram")


def _build_models(counts: pa.Table) -> dict[str, KneserNey]:
    models = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.field("lang") == lang)
        ngrams = unpack_binary_column(lang_counts["gram"], "<u4")[0].reshape(
            len(lang_counts), -1
        )
        models[lang] = KneserNey.fit(ngrams, lang_counts["n"].to_numpy())
    return models


def _join_entropies(
    docs: DataFrame, identifier: LanguageIdentifier, output_col: str
) -> DataFrame:
    """Add the struct ``output_col`` with each text's ``length`` and entropy ``bits`` under the identifier's tables."""
    broadcast = share(docs.sparkSession, replace(identifier, tables=None))
    digest = unhex(sha2(coalesce(text_of(docs), lit("")), 256)).alias("digest")
    schema = "digest BINARY, bits ARRAY<DOUBLE>, length BIGINT, gram ARRAY<BINARY>, weight ARRAY<DOUBLE>"
    partial_scores = map_chunks(
        docs.select(digest, text_of(docs).alias("text")),
        lambda chunk: broadcast.value.split(chunk),
        schema,
    )
    dedup_aggs = {column: f"first({column})" for column in partial_scores.columns[1:]}
    texts = stage(
        aggregate(partial_scores, ["digest"], {**dedup_aggs, "copies": "count(*)"})
    )

    uncovered = texts.selectExpr("digest", "inline(arrays_zip(gram, weight))")
    doc_freqs = stage(aggregate(uncovered, ["gram"], {"n_texts": "count(*)"}))
    bits_expr = "transform(sort_array(collect_list(struct(lang, chance))), found -> -log2(found.chance))"
    ngram_bits = aggregate(
        identifier.tables.chances(doc_freqs), ["gram"], {"bits": bits_expr}
    )
    joined = HotKeys.from_sizes(doc_freqs, ["gram"], "n_texts").join(
        uncovered, ngram_bits, ["digest"]
    )
    terms = joined.unionByName(
        texts.selectExpr("digest", "bits", "length", "1D AS weight"),
        allowMissingColumns=True,
    )
    sums = ", ".join(
        f"sum(weight * bits[{lang_idx}])" for lang_idx in range(len(identifier.models))
    )
    entropies = stage(
        aggregate(
            terms,
            ["digest"],
            {output_col: f"struct(array({sums}) AS bits, max(length) AS length)"},
        )
    )

    # Pack the document columns into a struct to avoid name collisions in the join.
    salt_col = docs["doc_id"] if "doc_id" in docs.columns else lit(0)
    packed = docs.select(struct("*").alias("doc"), digest, salt_col.alias("spread"))
    return (
        HotKeys.from_sizes(texts, ["digest"], "copies")
        .join(packed, entropies, ["spread"])
        .select("doc.*", output_col)
    )


def _calibrate(
    identifier: LanguageIdentifier, holdout: DataFrame, options: LanguageOptions
) -> LanguageIdentifier:
    broadcast = share(holdout.sparkSession, replace(identifier, tables=None))
    languages = np.array(list(identifier.models), object)
    if identifier.tables is not None:
        holdout = _join_entropies(holdout, identifier, "measured").select(
            "lang", "measured"
        )

    def score_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        bits, lengths = broadcast.value.entropies(chunk)
        is_label = chunk["lang"].to_numpy(zero_copy_only=False)[:, None] == languages
        losses = [
            -(_log_posterior(bits, lengths, choice) * is_label).sum(axis=1)
            for choice in SHARPNESS_CHOICES
        ]
        is_valid = (lengths > 0) & is_label.any(axis=1)
        yield {
            "best": languages[bits.argmin(axis=1)[is_valid]],
            "bits": bits.min(axis=1)[is_valid],
            "spread": _entropy_deviation_scale(lengths[is_valid]),
            "losses": list(np.column_stack(losses)[is_valid]),
        }

    # Rounding keeps cardinality low, so exact percentiles need little memory regardless of data size.
    scored = stage(
        map_chunks(
            holdout,
            score_chunk,
            "best STRING, bits DOUBLE, spread DOUBLE, losses ARRAY<DOUBLE>",
        )
    )
    median_bits = aggregate(
        scored, ["best"], {"typical": "percentile(round(bits, 2), 0.5)"}
    )
    excess_expr = f"percentile(round((bits - typical) / spread, 2), {1 - options.false_rejection_rate})"
    loss_exprs = [
        f"round(sum(losses[{idx}]), 6)" for idx in range(len(SHARPNESS_CHOICES))
    ]
    max_excess, *losses = (
        scored.join(median_bits, "best").selectExpr(excess_expr, *loss_exprs).first()
    )
    if max_excess is None:
        return identifier
    return replace(
        identifier,
        typical_bits=dict(median_bits.collect()),
        max_excess_bits=max(max_excess, options.min_excess_bits),
        sharpness=SHARPNESS_CHOICES[int(np.argmin(losses))],
    )
