"""Byte-pair encoding (BPE) as a lazily determinised finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent pair (Berglund and
van der Merwe, "Formalizing BPE Tokenization", 2023). This defines a nondeterministic transducer that reads a token's
bytes and may complete the token if it can follow the previous one. Each deterministic state is the set of hypotheses
consistent with the input so far, each with its pending tokens. The prefix common to all hypotheses is emitted. A
hypothesis is pruned once it matches no token prefix, so the output delay depends on the vocabulary, not the input.

Only states reached by the input are built. Once an arc is cached, its byte costs one dictionary lookup.
"""

import marshal
import struct
from collections.abc import Mapping
from itertools import pairwise

Tokens = tuple[int, ...]
# Each hypothesis is a pair of (completed tokens, byte prefix of the next token).
Hypotheses = list[tuple[Tokens, bytes]]

# State ids are multiples of this value, so state + byte uniquely identifies an arc.
_STATE_STEP = 256


def pack_ids(ids: Tokens) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Transducer:
    """A BPE encoder equivalent to repeatedly merging the lowest-ranked adjacent pair.

    ``ranks`` must contain all single-byte tokens. Each arc uses about 250 bytes, including amortised state storage.
    When the cache reaches ``max_arcs``, it is cleared and rebuilt on demand.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 600_000) -> None:
        self._ranks, self._max_arcs = ranks, max_arcs
        self._spellings = {rank: token for token, rank in ranks.items()}
        self._prefixes = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._arcs: dict[int, tuple[bytes, int]] = {}
        self._restart()

    @property
    def n_arcs(self) -> int:
        """The number of cached arcs."""
        return len(self._arcs)

    def encode(self, data: bytes) -> bytes:
        """Encode ``data`` as packed token ids in a single left-to-right pass."""
        state = 0
        output = bytearray()
        get_cached_arc = self._arcs.get
        for byte in data:
            emitted, state = get_cached_arc(state + byte) or self._add_arc(state, byte)
            output += emitted
        return bytes(output + self._final_outputs[state // _STATE_STEP])

    def _restart(self) -> None:
        """Reset the cache to the start state. Hypotheses are stored serialised, which uses a fifth of the memory."""
        self._arcs.clear()
        self._states: dict[bytes, int] = {}
        self._guesses, self._final_outputs = [marshal.dumps([])], [b""]

    def _add_arc(self, state: int, byte: int) -> tuple[bytes, int]:
        symbol = bytes([byte])
        final_output = self._final_outputs[state // _STATE_STEP]
        previous = marshal.loads(self._guesses[state // _STATE_STEP])
        hypotheses = [
            (tokens, extended)
            for tokens, prefix in previous
            if (extended := prefix + symbol) in self._prefixes
        ]
        hypotheses.append(
            (struct.unpack(f"<{len(final_output) // 4}I", final_output), symbol)
        )
        n_common = 0
        for column in zip(*(tokens for tokens, _ in hypotheses)):
            if len(set(column)) > 1:
                break
            n_common += 1
        if is_full := len(self._arcs) >= self._max_arcs:
            self._restart()
        arc = final_output[: 4 * n_common], self._state_of(
            [(tokens[n_common:], prefix) for tokens, prefix in hypotheses]
        )
        if not is_full:
            self._arcs[state + byte] = arc
        return arc

    def _state_of(self, hypotheses: Hypotheses) -> int:
        # Use marshal version 2: later versions encode shared references, so equal values could serialise differently.
        serialised = marshal.dumps(hypotheses, 2)
        if serialised not in self._states:
            self._states[serialised] = len(self._guesses) * _STATE_STEP
            self._guesses.append(serialised)
            self._final_outputs.append(pack_ids(self._close(hypotheses)))
        return self._states[serialised]

    def _close(self, hypotheses: Hypotheses) -> Tokens:
        """Return the tokens of the only hypothesis valid at end of input. The last needs no check if all others fail."""
        *candidates, fallback = [
            (tokens, prefix) for tokens, prefix in hypotheses if prefix in self._ranks
        ]
        tokens, last_token = next(
            (candidate for candidate in candidates if self._may_follow(*candidate)),
            fallback,
        )
        return *tokens, self._ranks[last_token]

    def _may_follow(self, tokens: Tokens, next_token: bytes) -> bool:
        """Check that BPE re-encodes the bytes of the last of ``tokens`` plus ``next_token`` as those same tokens."""
        expected = [*(self._spellings[rank] for rank in tokens[-1:]), next_token]
        parts = [bytes([byte]) for byte in b"".join(expected)]
        while merges := [
            (self._ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in self._ranks
        ]:
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == expected
