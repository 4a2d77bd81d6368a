"""Byte-level BPE encoding and decoding. Neither requires a shuffle.

Text is pre-tokenized with a regex, and each piece is encoded by the transducer in :mod:`airshed.llm.transducer`.
Each Python worker caches the transducer states it builds and reuses them across tasks.
"""

import base64
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from airshed.llm.arrays import lengths_to_offsets, pack_binary_column
from airshed.llm.joins import text_of
from airshed.llm.tasks import Columns, BoundedCache, add_columns, raw_texts, share
from airshed.llm.transducer import Transducer, pack_ids
from airshed.llm.utf8 import Utf8Stream

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_TOKENS = 2**21
PIECE_CACHE_SIZE = 200_000
DECODE_BLOCK_SIZE = 4096

_LONG_TEXT_THRESHOLD = 2**20
_TOKEN_ID_DTYPE = np.dtype("<u4")


class Tokenizer:
    """Byte-level BPE tokenizer defined by token ranks and a split pattern. Special tokens are not supported."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary has a token for every byte.")
        if len({rank for rank in ranks.values() if 0 <= rank < MAX_TOKENS}) < len(
            ranks
        ):
            raise ValueError(
                f"Ranks must be distinct numbers from 0 to {MAX_TOKENS - 1}."
            )
        self.ranks = dict(ranks)
        self.pattern = regex.compile(pattern)

    def __reduce__(self) -> tuple:
        return Tokenizer, (self.ranks, self.pattern.pattern)

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a ``.tiktoken`` file (one base64 token and its rank per line). Only the driver needs access to it."""
        entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids. Pieces already in the vocabulary skip BPE merging."""
        is_long = len(text) > _LONG_TEXT_THRESHOLD
        pieces = (
            (match[0] for match in self.pattern.finditer(text))
            if is_long
            else self.pattern.findall(text)
        )
        return np.frombuffer(
            b"".join(map(self._piece_ids.__getitem__, pieces)), _TOKEN_ID_DTYPE
        )

    def decode_stream(self, blocks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Incrementally decode blocks of ids into complete characters. Unknown ids and invalid UTF-8 become U+FFFD."""
        decoder = Utf8Stream()
        unknown_id = len(self._spellings) - 1
        for ids in map(np.asarray, blocks):
            tokens = self._spellings.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
                    np.int32
                )
            )
            yield decoder.feed(b"".join(tokens.tolist()))
        yield decoder.finish()

    def decode(self, ids: Sequence[int]) -> str:
        """Decode a complete sequence of token ids to text."""
        blocks = (
            ids[start : start + DECODE_BLOCK_SIZE]
            for start in range(0, len(ids), DECODE_BLOCK_SIZE)
        )
        return "".join(self.decode_stream(blocks))

    @cached_property
    def _piece_ids(self) -> BoundedCache:
        ranks = self.ranks
        transducer = Transducer(self.ranks)

        def encode_piece(piece: str) -> bytes:
            piece_bytes = piece.encode()
            return (
                pack_ids((ranks[piece_bytes],))
                if piece_bytes in ranks
                else transducer.encode(piece_bytes)
            )

        return BoundedCache(encode_piece, PIECE_CACHE_SIZE)

    @cached_property
    def _spellings(self) -> np.ndarray:
        tokens_by_rank = {rank: token for token, rank in self.ranks.items()}
        return np.array(
            [
                tokens_by_rank.get(rank, "�".encode())
                for rank in range(max(tokens_by_rank) + 2)
            ],
            object,
        )


def encode(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row's full ``text``, adding ``token_ids`` and ``n_tokens``. Null text produces no tokens.

    The ids are an integer array or, if ``packed``, little-endian uint32 bytes as stored in training shards.
    ``round_trip`` also adds ``decoded_text``, avoiding the second Python worker per task that a separate
    :func:`decode` call would need.
    """
    shared_tokenizer = share(docs_df.sparkSession, tokenizer)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        encoded_rows = [
            shared_tokenizer.value.encode(text.decode(errors="replace"))
            for text in raw_texts(batch)
        ]
        ids = np.concatenate(encoded_rows)
        counts = [len(row) for row in encoded_rows]
        token_ids = (
            pack_binary_column(ids, counts)
            if packed
            else pa.ListArray.from_arrays(
                lengths_to_offsets(counts), ids.astype(np.int32)
            )
        )
        decoded = (
            {"decoded_text": list(map(shared_tokenizer.value.decode, encoded_rows))}
            if round_trip
            else {}
        )
        return {"token_ids": token_ids, "n_tokens": counts, **decoded}

    schema = f"token_ids {'BINARY' if packed else 'ARRAY<INT>'}, n_tokens BIGINT"
    return add_columns(
        docs_df,
        {"text": text_of(docs_df)},
        encode_batch,
        f"{schema}, decoded_text STRING" if round_trip else schema,
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``token_ids`` (array or packed binary) into a ``text`` column.

    Null ``token_ids`` produce null text. Null elements, unknown ids and invalid UTF-8 become U+FFFD. In packed
    input, trailing bytes after the last complete id are ignored.
    """
    shared_tokenizer = share(df.sparkSession, tokenizer)

    def to_id_array(value: pa.Scalar) -> np.ndarray:
        if isinstance(value, pa.ListScalar):
            return value.values.to_numpy(zero_copy_only=False)
        return np.frombuffer(
            value.as_buffer(),
            _TOKEN_ID_DTYPE,
            len(value.as_buffer()) // _TOKEN_ID_DTYPE.itemsize,
        )

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "text": [
                (
                    shared_tokenizer.value.decode(to_id_array(ids))
                    if ids.is_valid
                    else None
                )
                for ids in batch["ids"]
            ]
        }

    return add_columns(df, {"ids": df["token_ids"]}, decode_batch, "text STRING")
