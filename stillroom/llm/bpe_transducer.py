"""BPE merges compiled into a lazily determinised finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if no merge applies across the
boundary between adjacent tokens. A non-deterministic transducer can therefore hypothesise token
boundaries and validate each one locally. Each deterministic state is a set of such hypotheses with
their pending tokens; a token is emitted once all hypotheses agree on it. The output delay is
bounded by the vocabulary, not the text. States and arcs are built on first use and cached, after
which each byte costs one lookup.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence

# Completed tokens not yet emitted, and the bytes of the current partial token.
Hypothesis = tuple[tuple[int, ...], bytes]
Merges = dict[tuple[int, int], int]

N_BYTES = 256
MAX_ARCS = 250_000
_START_STATE = 0


def parse_ranks(content: bytes) -> list[bytes]:
    """Parse a rank file (one base64 token and its rank per line) into tokens ordered by rank."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    tokens = [tokens_by_rank.get(rank) for rank in range(len(tokens_by_rank))]
    if None in tokens or set(tokens[:N_BYTES]) != {
        bytes([byte]) for byte in range(N_BYTES)
    }:
        raise ValueError(
            "ranks must count from 0 without gaps and start with the 256 bytes"
        )
    return tokens


class MergeTable:
    """Maps each merged token to the pair that forms it. A token's id is its merge rank."""

    def __init__(self, tokens: Sequence[bytes]):
        self.ids = {token: rank for rank, token in enumerate(tokens)}
        self._parts: dict[int, tuple[int, int]] = {}
        self._merged: Merges = {}
        for rank, token in enumerate(tokens[N_BYTES:], N_BYTES):
            splits = (
                (self.ids.get(token[:i], rank), self.ids.get(token[i:], rank))
                for i in range(1, len(token))
            )
            pair = next(
                (
                    split
                    for split in splits
                    if max(split) < rank and self.stay_apart(*split)
                ),
                None,
            )
            if pair is None:
                raise ValueError(f"no merge of earlier tokens makes {token!r}")
            self._parts[rank], self._merged[pair] = pair, rank

    def stay_apart(self, left: int, right: int) -> bool:
        """Check whether the concatenated bytes of two tokens encode to the same two tokens.

        Merges along the boundary are undone in reverse order. At each step, the two adjacent
        tokens must not have a merge that applies before the one that consumed them. On a tie, the
        leftmost merge applies first.
        """
        rank_limit = len(self.ids)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if max(left, right) < N_BYTES:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False


class Transducer:
    """Encodes bytes from left to right, resetting its state cache when it reaches ``max_arcs``."""

    def __init__(self, tokens: Sequence[bytes], max_arcs: int = MAX_ARCS):
        self._table = MergeTable(tokens)
        prefixes = (token[:end] for token in tokens for end in range(1, len(token) + 1))
        # Intern prefixes so that hypotheses share a single copy of each.
        self._prefixes = {prefix: prefix for prefix in prefixes}
        self._max_arcs = max_arcs
        self._arcs: dict[int, tuple[int, tuple[int, ...]]] = {}
        self._forget()

    def encode(self, data: bytes, ids: list[int]) -> None:
        """Encode one pre-tokenised piece of text and append its token ids to ``ids``."""
        arcs, state = self._arcs, _START_STATE
        for byte in data:
            state, emitted = arcs.get(state + byte) or self._add_arc(state, byte)
            ids += emitted
        ids += self._states[state][1]

    def _forget(self) -> None:
        self._arcs.clear()
        # State ids are multiples of 256, so state + byte is a unique arc key. Each state stores
        # its hypotheses and the tokens to emit if the input ends there.
        self._states: dict[int, tuple[tuple[Hypothesis, ...], tuple[int, ...]]] = {
            _START_STATE: ((), ())
        }
        self._numbers: dict[tuple[Hypothesis, ...], int] = {(): _START_STATE}

    def _add_arc(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        hypotheses, final_tokens = self._states[state]
        if len(self._arcs) >= self._max_arcs:
            self._forget()
            state = self._number(hypotheses)
        next_byte = bytes([byte])
        extended = (
            (pending, self._prefixes.get(prefix + next_byte))
            for pending, prefix in hypotheses
        )
        viable = [(pending, prefix) for pending, prefix in extended if prefix]
        n_common = len(final_tokens)
        for pending, _ in viable:
            while pending[:n_common] != final_tokens[:n_common]:
                n_common -= 1
        viable.append((final_tokens, self._prefixes[next_byte]))
        next_state = self._number(
            tuple((pending[n_common:], prefix) for pending, prefix in viable)
        )
        self._arcs[state + byte] = next_state, final_tokens[:n_common]
        return self._arcs[state + byte]

    def _number(self, hypotheses: tuple[Hypothesis, ...]) -> int:
        state = self._numbers.setdefault(hypotheses, N_BYTES * len(self._numbers))
        if state not in self._states:
            self._states[state] = hypotheses, self._ending(hypotheses)
        return state

    def _ending(self, hypotheses: tuple[Hypothesis, ...]) -> tuple[int, ...]:
        """Return the tokens of the only hypothesis that is valid if the input ends here."""
        for pending, prefix in hypotheses:
            last_id = self._table.ids.get(prefix)
            if last_id is not None and (
                not pending or self._table.stay_apart(pending[-1], last_id)
            ):
                return (*pending, last_id)
        raise AssertionError("every string of bytes has an encoding")
