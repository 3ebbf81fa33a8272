"""An incremental UTF-8 state machine for decoding tokens that end in the middle of a character."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from stillroom.llm.batches import binary_array, byte_view

READY, NEEDS_1, NEEDS_2, NEEDS_3, AFTER_E0, AFTER_ED, AFTER_F0, AFTER_F4 = range(8)
_REJECT_STATE = -1
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()

# Well-formed byte sequences per the Unicode standard: (state, min byte, max byte, next state).
_TRANSITION_RANGES = (
    (READY, 0x00, 0x7F, READY),
    (READY, 0xC2, 0xDF, NEEDS_1),
    (READY, 0xE0, 0xE0, AFTER_E0),
    (READY, 0xE1, 0xEC, NEEDS_2),
    (READY, 0xED, 0xED, AFTER_ED),
    (READY, 0xEE, 0xEF, NEEDS_2),
    (READY, 0xF0, 0xF0, AFTER_F0),
    (READY, 0xF1, 0xF3, NEEDS_3),
    (READY, 0xF4, 0xF4, AFTER_F4),
    (AFTER_E0, 0xA0, 0xBF, NEEDS_1),
    (AFTER_ED, 0x80, 0x9F, NEEDS_1),
    (AFTER_F0, 0x90, 0xBF, NEEDS_2),
    (AFTER_F4, 0x80, 0x8F, NEEDS_2),
    (NEEDS_3, 0x80, 0xBF, NEEDS_2),
    (NEEDS_2, 0x80, 0xBF, NEEDS_1),
    (NEEDS_1, 0x80, 0xBF, READY),
)


def _build_transitions() -> np.ndarray:
    """Build the [state, byte] transition table. The last row is the absorbing reject state."""
    table = np.full((AFTER_F4 + 2, 256), _REJECT_STATE, np.int8)
    for state, min_byte, max_byte, next_state in _TRANSITION_RANGES:
        table[state, min_byte : max_byte + 1] = next_state
    return table


_NEXT_STATE = _build_transitions()


def decode_stream(chunks: Iterable[bytes]) -> Iterator[str]:
    """Decode UTF-8 incrementally, yielding the characters completed by each chunk.

    Incomplete characters are buffered. Each ill-formed sequence is replaced with one U+FFFD, as is
    a character that is still incomplete at the end of the stream.
    """
    state, pending = READY, bytearray()
    for chunk in chunks:
        complete = bytearray()
        for byte in chunk:
            if state != READY and _NEXT_STATE[state, byte] == _REJECT_STATE:
                complete += _REPLACEMENT
                state, pending = READY, bytearray()
            state = _NEXT_STATE[state, byte]
            pending.append(byte)
            if state in (READY, _REJECT_STATE):
                complete += pending if state == READY else _REPLACEMENT
                state, pending = READY, bytearray()
        yield complete.decode()
    if pending:
        yield _REPLACEMENT.decode()


class TokenDecoder:
    """Decodes batches of token ID lists, advancing the UTF-8 state machine one token at a time."""

    def __init__(self, tokens: Sequence[bytes]):
        self._tokens = pa.array(tokens, pa.large_binary())
        data, offsets = byte_view(self._tokens)
        lengths = np.diff(offsets)
        self._after = np.repeat(
            np.arange(len(_NEXT_STATE), dtype=np.int8)[:, None], len(tokens), axis=1
        )
        for byte_idx in range(lengths.max()):
            active = np.flatnonzero(lengths > byte_idx)
            self._after[:, active] = _NEXT_STATE[
                self._after[:, active], data[offsets[active] + byte_idx]
            ]

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list to text. Only rows with invalid UTF-8 fall back to bytewise decoding."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._tokens):
            raise ValueError(f"ids must be between 0 and {len(self._tokens) - 1}")
        offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        tokens = self._tokens.take(ids)
        data, token_offsets = byte_view(tokens)
        texts = binary_array(data, token_offsets[offsets])
        if len(invalid_rows := self._refused_rows(ids, offsets)):
            sanitized = texts.to_pylist()
            for row in invalid_rows:
                row_tokens = tokens[offsets[row] : offsets[row + 1]].to_pylist()
                sanitized[row] = "".join(decode_stream(row_tokens)).encode()
            texts = pa.array(sanitized, pa.large_binary())
        return texts.view(pa.large_string()).cast(pa.string())

    def _refused_rows(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the indices of rows with invalid UTF-8, tracking characters that span tokens."""
        state_from_ready = self._after[READY][ids]
        is_invalid = state_from_ready == _REJECT_STATE
        positions = np.flatnonzero(state_from_ready > READY)
        state, rows = (
            state_from_ready[positions],
            np.searchsorted(offsets, positions, "right") - 1,
        )
        invalid_rows = []
        while len(positions):
            positions = positions + 1
            next_state = self._after[state, ids.take(positions, mode="clip")]
            state = np.where(positions < offsets[rows + 1], next_state, _REJECT_STATE)
            is_invalid[positions[state != _REJECT_STATE]] = False
            invalid_rows.append(rows[state == _REJECT_STATE])
            positions, rows, state = (
                values[state > READY] for values in (positions, rows, state)
            )
        invalid_rows.append(
            np.searchsorted(offsets, np.flatnonzero(is_invalid), "right") - 1
        )
        return np.unique(np.concatenate(invalid_rows))
