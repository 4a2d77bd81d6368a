"""Per-language Kneser-Ney models stored as Spark tables, for n-gram sets too large for a single machine.

The probabilities match :class:`KneserNey`. N-grams are encoded as binary, four bytes per character. Every join between
n-gram orders adds or removes one character, so the rows per join key and language are bounded by the alphabet size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from airshed.llm.arrays import hash_rows, unpack_binary_column
from airshed.llm.kneser_ney import DISCOUNT, UNIFORM_PROBABILITY, HashArray, KneserNey
from airshed.operators.frames import aggregate, union_all, with_columns
from airshed.sources.scratch import stage

_CONTEXT_EXPR = "substring(gram, 1, length(gram) - 4)"
_BACKOFF_GRAM_EXPR = "substring(gram, 5)"


@dataclass(frozen=True)
class NgramTables:
    """A pair of model tables for each n-gram order, starting at 1.

    The first holds the discounted probability (``share``) by ``lang`` and ``gram``. The second holds the backoff
    weight (``leftover``) by ``lang`` and ``context``.
    """

    levels: tuple[tuple[DataFrame, DataFrame], ...]

    @classmethod
    def fit(cls, counts: DataFrame, order: int) -> "NgramTables":
        """Fit from the count ``n`` (at least 1) of each distinct ``lang`` and ``gram`` of ``order`` characters."""
        counts_by_order = [counts]
        for _ in range(order - 1):
            backoff_grams = with_columns(
                counts_by_order[-1], {"gram": _BACKOFF_GRAM_EXPR}
            )
            counts_by_order.append(
                aggregate(backoff_grams, ["lang", "gram"], {"n": "count(*)"})
            )
        grams = stage(
            with_columns(
                union_all(counts_by_order),
                {"width": "length(gram) DIV 4", "context": _CONTEXT_EXPR},
            )
        )
        context_keys = ["width", "lang", "context"]
        agg_exprs = {
            "total": "sum(n)",
            "leftover": f"float({DISCOUNT}D * count(*) / sum(n))",
        }
        contexts = stage(aggregate(grams, context_keys, agg_exprs))
        prob_expr = f"float((n - {DISCOUNT}D) / total) AS share"
        probs = stage(
            grams.join(contexts, context_keys).selectExpr(
                "width", "lang", "gram", prob_expr
            )
        )
        return cls(
            tuple(
                tuple(
                    table.where(f"width = {length}").drop("width", "total")
                    for table in (probs, contexts)
                )
                for length in range(1, order + 1)
            )
        )

    def chances(self, grams: DataFrame) -> DataFrame:
        """Return P(last character | context) as ``chance`` for each distinct ``gram`` and every ``lang``."""
        scored = self._languages().selectExpr(
            "lang", "X'' AS gram", f"{UNIFORM_PROBABILITY}D AS chance"
        )
        prob_expr = "coalesce(double(share), 0) + coalesce(double(leftover), 1) * chance AS chance"
        for length, (probs, backoffs) in enumerate(self.levels, 1):
            suffixes = _ngram_suffixes(grams, length).join(
                scored.withColumnRenamed("gram", "shorter"), "shorter"
            )
            joined = suffixes.join(probs, ["lang", "gram"], "left").join(
                backoffs, ["lang", "context"], "left"
            )
            scored = joined.selectExpr("lang", "gram", prob_expr)
        return scored

    def excerpts(self, grams: DataFrame) -> dict[str, KneserNey]:
        """Collect the subset of each model needed to score a bounded set of n-grams exactly, sorted by language."""
        languages = sorted(row.lang for row in self._languages().collect())
        levels = []

        def collect_lookups(
            table: DataFrame,
            suffixes: DataFrame,
            key_col: str,
            value_col: str,
            key_length: int,
        ) -> dict[str, HashArray]:
            matched = table.join(suffixes, key_col, "left_semi").toArrow()
            lookups = {}
            for lang in languages:
                rows = matched.filter(pc.field("lang") == lang)
                hashes = hash_rows(
                    unpack_binary_column(rows[key_col], "<u4")[0].reshape(
                        len(rows), key_length
                    )
                )
                lookups[lang] = HashArray.of(hashes, np.asarray(rows[value_col]))
            return lookups

        for length, (probs, backoffs) in enumerate(self.levels, 1):
            suffixes = _ngram_suffixes(grams, length)
            prob_lookups = collect_lookups(probs, suffixes, "gram", "share", length)
            levels.append(
                (
                    prob_lookups,
                    collect_lookups(
                        backoffs, suffixes, "context", "leftover", length - 1
                    ),
                )
            )
        return {
            lang: KneserNey(
                tuple((probs[lang], backoffs[lang]) for probs, backoffs in levels)
            )
            for lang in languages
        }

    def _languages(self) -> DataFrame:
        """Return one row per language, relying on unigrams having a single (empty) context in each."""
        return self.levels[0][1].select("lang")


def _ngram_suffixes(grams: DataFrame, length: int) -> DataFrame:
    suffixes = grams.selectExpr(f"substring(gram, {-4 * length}) AS gram").distinct()
    return with_columns(
        suffixes, {"context": _CONTEXT_EXPR, "shorter": _BACKOFF_GRAM_EXPR}
    )
