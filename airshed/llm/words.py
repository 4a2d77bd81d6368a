"""Tokenise a batch of texts into 64-bit word hashes. Words are delimited by ASCII whitespace."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

from airshed.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# Hashing is vectorised, eight bytes at a time. The few words longer than this are hashed individually.
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class Words:
    """Word hashes for a batch of texts. The hashes of text ``i`` are ``hashes[offsets[i] : offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], fold_case: bool = False) -> "Words":
        """Tokenise and hash UTF-8 texts. ``fold_case`` lower-cases ASCII letters only."""
        data = b" ".join([b"", *texts, b" " * 8])
        data = data.lower() if fold_case else data
        byte_values = np.frombuffer(data, np.uint8)
        is_whitespace = (byte_values == 0x20) | (
            (byte_values >= 0x09) & (byte_values <= 0x0D)
        )
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2]
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        return cls(
            _hash_spans(data, starts, ends - starts),
            np.searchsorted(starts, text_starts),
        )


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    chunks = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    hashes = mix64(
        (chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                chunks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes
