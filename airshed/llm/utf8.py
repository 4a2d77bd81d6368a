"""Incremental UTF-8 decoding, for input where a character may span several tokens."""

_CONTINUATION_RANGE = (0x80, 0xBF)
# Well-formed multi-byte sequences per the Unicode standard: lead byte range -> continuation byte ranges.
_SEQUENCES = {
    (0xC2, 0xDF): (_CONTINUATION_RANGE,),
    (0xE0, 0xE0): ((0xA0, 0xBF), _CONTINUATION_RANGE),
    (0xE1, 0xEC): (_CONTINUATION_RANGE, _CONTINUATION_RANGE),
    (0xED, 0xED): ((0x80, 0x9F), _CONTINUATION_RANGE),
    (0xEE, 0xEF): (_CONTINUATION_RANGE, _CONTINUATION_RANGE),
    (0xF0, 0xF0): ((0x90, 0xBF), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    (0xF1, 0xF3): (_CONTINUATION_RANGE, _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    (0xF4, 0xF4): ((0x80, 0x8F), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
}
_RANGES_BY_LEAD_BYTE = {
    lead: ranges
    for (low, high), ranges in _SEQUENCES.items()
    for lead in range(low, high + 1)
}
_MAX_PENDING_BYTES = 3


class Utf8Stream:
    """An incremental decoder that buffers incomplete characters and replaces ill-formed bytes with U+FFFD.

    Its state is the expected range of each remaining continuation byte in the current character.
    """

    def __init__(self) -> None:
        self._held, self._expected = b"", ()

    def feed(self, data: bytes) -> str:
        """Consume ``data`` and return the characters it completes."""
        # A lead byte resets the decoder, so the state depends only on the last three bytes.
        expected, n_pending = (
            ((), 0)
            if len(data) > _MAX_PENDING_BYTES
            else (self._expected, len(self._held))
        )
        for byte in data[-_MAX_PENDING_BYTES:]:
            if expected and expected[0][0] <= byte <= expected[0][1]:
                expected, n_pending = expected[1:], n_pending + 1
            else:
                expected = _RANGES_BY_LEAD_BYTE.get(byte, ())
                n_pending = 1
        data = self._held + data
        n_complete = len(data) - n_pending if expected else len(data)
        self._held, self._expected = data[n_complete:], expected
        return data[:n_complete].decode(errors="replace")

    def finish(self) -> str:
        """Flush the decoder, returning U+FFFD for a truncated character or an empty string otherwise."""
        pending, self._held, self._expected = self._held, b"", ()
        return pending.decode(errors="replace")
