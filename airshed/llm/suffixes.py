"""Per-task operations on a sparse suffix array: sampling suffixes and matching them once sorted.

A *window* is a sequence of ``min_words`` words, and a *seed* is a third as long. Each window is represented by the
suffix starting at its minimiser, the seed with the smallest hash (Roberts et al., 2004). The minimiser depends only on
the window's words, so identical windows select the same offset, and adjacent windows usually share a minimiser.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from airshed.llm.arrays import (
    GOLDEN_GAMMA,
    expand_ranges,
    hash_rows,
    mix64,
    pack_binary_column,
    padded,
    run_offsets,
    unpack_binary_column,
    windows,
)
from airshed.llm.words import Words


def seed_length(min_words: int) -> int:
    """Return the seed length in words. Longer seeds give fewer chance matches but more minimisers."""
    return max(1, min_words // 3)


@dataclass(frozen=True)
class Anchors:
    """The suffixes sampled from a chunk of texts.

    Each suffix starts at word ``position`` of text ``row``. The windows it represents extend ``before`` words to the
    left and ``after`` words to the right of that position.
    """

    words: Words
    row: np.ndarray
    position: np.ndarray
    seed: np.ndarray
    before: np.ndarray
    after: np.ndarray

    @classmethod
    def of(cls, words: Words, min_words: int) -> "Anchors":
        """Compute the minimiser of every window, breaking ties by the leftmost seed."""
        seeds = hash_rows(windows(words.hashes, seed_length(min_words)))
        rolling_min = (seeds >> 32 << 32) | np.arange(len(seeds), dtype=np.uint64)
        span = 1
        seeds_per_window = min_words - seed_length(min_words) + 1
        while step := min(span, seeds_per_window - span):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span = span + step
        starts = expand_ranges(
            words.offsets[:-1], np.maximum(np.diff(words.offsets) - min_words + 1, 0)
        )
        minimisers = (rolling_min[starts] & 0xFFFFFFFF).astype(np.int64)
        runs = run_offsets(minimisers)
        anchor = minimisers[runs[:-1]]
        first = starts[runs[:-1]]
        last = starts[runs[1:] - 1]
        row = np.searchsorted(words.offsets, anchor, "right") - 1
        position = anchor - words.offsets[row]
        return cls(
            words,
            row,
            position,
            seeds[anchor].view(np.int64),
            anchor - first,
            last + min_words - anchor,
        )

    def contexts(self, indices: np.ndarray) -> dict[str, pa.Array]:
        """Pack 32-bit word hashes for each selected anchor's ``suffix`` and the words ``before`` it (nearest first)."""
        start = self.words.offsets[self.row[indices]] + self.position[indices]
        before = self.before[indices]
        after = self.after[indices]
        word_hashes = self.words.hashes.astype(np.uint32)
        return {
            "suffix": pack_binary_column(
                word_hashes[expand_ranges(start, after)], after
            ),
            "before": pack_binary_column(
                word_hashes[-expand_ranges(1 - start, before)], before
            ),
        }


@dataclass(frozen=True)
class SortedSuffixes:
    """Suffix array segments. ``shared`` is each suffix's longest common prefix (LCP) length with its predecessor."""

    right: np.ndarray
    n_right: np.ndarray
    left: np.ndarray
    n_left: np.ndarray
    shared: np.ndarray

    @classmethod
    def of(
        cls, chunk: pa.RecordBatch, segment_starts: np.ndarray, min_words: int
    ) -> "SortedSuffixes":
        """Unpack sorted :meth:`Anchors.contexts` rows and compute their LCP array."""
        (suffixes, n_right), (before, n_left) = (
            unpack_binary_column(chunk[name], np.uint32)
            for name in ("suffix", "before")
        )
        right = padded(suffixes, n_right, min_words)
        padded_lcp = np.logical_and.accumulate(right[1:] == right[:-1], axis=1).sum(
            axis=1
        )
        lcp = np.concatenate(
            [[0], np.minimum(padded_lcp, np.minimum(n_right[1:], n_right[:-1]))]
        )
        lcp[segment_starts] = 0
        return cls(right, n_right, padded(before, n_left, min_words), n_left, lcp)

    def equal_windows(
        self, order: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Find identical windows by extending matches left one word at a time, requiring one word less on the right.

        Yields ``(lead, rows, keys)``. ``rows`` lists, in the given ``order``, the suffixes representing a window that
        starts ``lead`` words earlier. Rows with identical windows have the same key.
        """
        min_words = self.right.shape[1]
        left_key = np.zeros(len(order), np.uint64)
        n_left = self.n_left[order]
        n_right = self.n_right[order]
        for lead in range(n_left.max() + 1):
            rows = order[(n_left >= lead) & (n_right >= min_words - lead)]
            right_group_ids = np.cumsum(self.shared < min_words - lead, dtype=np.uint64)
            yield lead, rows, left_key[rows] + right_group_ids[rows] * GOLDEN_GAMMA
            left_key = mix64(left_key + self.left[:, lead])

    def window_hashes(self, rows: np.ndarray, lead: int) -> np.ndarray:
        """Hash the windows that start ``lead`` words before the suffixes in ``rows``."""
        before = self.left[rows, :lead]
        after = self.right[rows, : self.right.shape[1] - lead]
        return hash_rows(np.hstack([before[:, ::-1], after]))
