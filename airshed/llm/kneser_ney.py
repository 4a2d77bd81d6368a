"""Character n-gram extraction and an interpolated Kneser-Ney language model (Chen and Goodman, 1999)."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex

from airshed.llm.arrays import expand_ranges, hash_rows, lengths_to_offsets, windows

DISCOUNT = 0.75
# Base character probability that every model backs off to.
UNIFORM_PROBABILITY = 2.0**-16

_OTHER, _MARK, _LETTER = range(3)
_SPACE = ord(" ")


def character_classes() -> np.ndarray:
    """Build a lookup table that classifies each code point as a letter, a combining mark or other."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    class_table = np.full(len(all_chars), _OTHER, np.uint8)
    for char_class, pattern in ((_MARK, r"\p{M}+"), (_LETTER, r"\p{L}+")):
        for match in regex.finditer(pattern, all_chars):
            class_table[match.start() : match.end()] = char_class
    return class_table


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode hashes, returning one input index per distinct hash and the code of every input hash."""
    encoded = pa.array(hashes).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    unique_idx[codes] = np.arange(len(codes))
    return unique_idx, codes


@dataclass(frozen=True)
class Ngrams:
    """Dictionary-encoded n-grams. Text ``i`` has ``distinct[kind[offsets[i] : offsets[i + 1]]]``.

    One n-gram ends at each symbol. Texts are lowercased, and separators between or after words collapse to one space.
    """

    distinct: np.ndarray
    kind: np.ndarray
    offsets: np.ndarray
    has_letter: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[bytes], order: int, class_table: np.ndarray
    ) -> "Ngrams":
        """Extract n-grams from one or more UTF-8 texts, using the lookup table from :func:`character_classes`."""
        padded = [
            f"{' ' * (order - 1)}{text.decode(errors='replace').lower()} "
            for text in texts
        ]
        starts = lengths_to_offsets([len(text) for text in padded])[:-1]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        classes = class_table.take(code_points)
        in_word = classes != _OTHER
        keep_mask = in_word | np.roll(in_word, 1)
        n_symbols = np.add.reduceat(keep_mask, starts, dtype=np.int32)
        keep_mask[starts[:, None] + np.arange(order - 1)] = True
        ngrams = windows(np.where(in_word, code_points, _SPACE)[keep_mask], order)
        valid_idx = expand_ranges(
            lengths_to_offsets(n_symbols + order - 1)[:-1], n_symbols
        )
        unique_idx, codes = factorize_hashes(hash_rows(ngrams).take(valid_idx))
        return cls(
            ngrams[valid_idx[unique_idx]],
            codes,
            lengths_to_offsets(n_symbols),
            np.maximum.reduceat(classes, starts) == _LETTER,
        )

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average ``values`` (one per distinct n-gram) over each text's n-grams. Texts without n-grams get 0."""
        counts = np.diff(self.offsets)
        means = np.zeros(len(self.has_letter))
        non_empty = counts > 0
        means[non_empty] = (
            np.add.reduceat(values.take(self.kind), self.offsets[:-1][non_empty])
            / counts[non_empty]
        )
        return means

    def tally(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text offsets, n-grams and relative frequencies for the distinct n-grams selected by ``mask``."""
        (positions,) = mask.take(self.kind).nonzero()
        text_idx = np.searchsorted(self.offsets, positions, "right") - 1
        pairs, counts = np.unique(
            text_idx * len(mask) + self.kind[positions], return_counts=True
        )
        text_idx, codes = np.divmod(pairs, len(mask))
        offsets = np.searchsorted(text_idx, np.arange(len(self.offsets)))
        return offsets, self.distinct[codes], counts / np.diff(self.offsets)[text_idx]


@dataclass(frozen=True)
class HashArray:
    """A read-only map, stored as sorted 64-bit hashes and their values."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, values: np.ndarray) -> "HashArray":
        """Build a sorted map from distinct hashes and their values."""
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up each hash by binary search, returning ``default`` for missing hashes."""
        if not len(self.hashes):
            return np.full(len(hashes), default, np.float32)
        positions = np.minimum(
            np.searchsorted(self.hashes, hashes), len(self.hashes) - 1
        )
        return np.where(
            self.hashes[positions] == hashes, self.values[positions], default
        )


@dataclass(frozen=True)
class KneserNey:
    """Discounted n-gram probabilities and context backoff weights for each order, starting with unigrams."""

    levels: tuple[tuple[HashArray, HashArray], ...]

    @classmethod
    def fit(cls, ngrams: np.ndarray, counts: np.ndarray) -> "KneserNey":
        """Fit a model from distinct highest-order n-grams and their counts, which must be at least 1.

        Lower orders use continuation counts: the number of distinct characters that precede the n-gram.
        """
        levels = []
        while ngrams.shape[1]:
            contexts, context_idx = np.unique(
                hash_rows(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_idx, counts)
            discounted_probs = HashArray.of(
                hash_rows(ngrams), (counts - DISCOUNT) / totals[context_idx]
            )
            levels.append(
                (
                    discounted_probs,
                    HashArray.of(
                        contexts, DISCOUNT * np.bincount(context_idx) / totals
                    ),
                )
            )
            unique_idx, codes = factorize_hashes(hash_rows(ngrams[:, 1:]))
            ngrams = ngrams[unique_idx, 1:]
            counts = np.bincount(codes)
        return cls(tuple(reversed(levels)))

    def chances(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each n-gram's last character given its context."""
        probs = np.full(len(ngrams), UNIFORM_PROBABILITY)
        for order, (discounted_probs, backoff_weights) in enumerate(self.levels, 1):
            suffix = ngrams[:, -order:]
            probs = (
                discounted_probs.get(hash_rows(suffix), 0)
                + backoff_weights.get(hash_rows(suffix[:, :-1]), 1) * probs
            )
        return probs
