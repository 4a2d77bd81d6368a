"""A pair of Bloom filters that distinguishes unique hashes from possible duplicates."""

import numpy as np

BITS_PER_HASH = 5
FILTER_WORD_DTYPE = np.dtype([("index", "<u4"), ("once", "<u8"), ("twice", "<u8")])


def _locate_bits(hashes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask for each hash. All bits for a hash fall in a single 64-bit word."""
    masks = np.zeros(len(hashes), np.uint64)
    for bit in range(BITS_PER_HASH):
        masks |= np.uint64(1) << ((hashes >> (6 * bit)) & 63)
    return ((hashes >> 32) % n_words).astype(np.int64), masks


def may_contain(filter_words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership in the filter. False positives are possible; false negatives are not."""
    indices, masks = _locate_bits(hashes, len(filter_words))
    return filter_words[indices] & masks == masks


class DuplicateBloomFilter:
    """Detect possible duplicates using two Bloom filters, ``once`` and ``twice``.

    A hash added more than once, including across merged filters, is guaranteed to be in ``twice``.
    """

    def __init__(self, n_words: int) -> None:
        self.once = np.zeros(n_words, np.uint64)
        self.twice = np.zeros(n_words, np.uint64)

    def add(self, hashes: np.ndarray) -> None:
        """Record one occurrence for each element of ``hashes``."""
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        indices, masks = _locate_bits(unique_hashes, len(self.once))
        is_duplicate = (counts > 1) | (self.once[indices] & masks == masks)
        np.bitwise_or.at(self.twice, indices[is_duplicate], masks[is_duplicate])
        np.bitwise_or.at(self.once, indices, masks)

    def used_words(self, start: int, end: int) -> np.ndarray:
        """Return the non-zero words of both filters in ``[start, end)``, indexed relative to ``start``."""
        indices = np.flatnonzero(self.once[start:end])
        return np.rec.fromarrays(
            [indices, self.once[start + indices], self.twice[start + indices]],
            dtype=FILTER_WORD_DTYPE,
        )

    def merge(self, other_words: np.ndarray) -> None:
        """Merge another filter's :meth:`used_words`. Bits set in both ``once`` filters are also set in ``twice``."""
        indices = other_words["index"]
        self.twice[indices] |= other_words["twice"] | (
            self.once[indices] & other_words["once"]
        )
        self.once[indices] |= other_words["once"]
