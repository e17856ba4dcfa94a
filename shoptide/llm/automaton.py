"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).
It starts from one state with a self-loop for every byte and applies a rewrite (gadget) per merge ``u v``, in order:

- add a transition ``uv`` alongside every path ``u v``, and
- redirect the ``u`` transitions to a new copy of their target state that has no ``v`` transition.

All transitions with the same label share a target, and a state has every transition that was not removed from it
or from a state it was copied from. Instead of a states-by-tokens matrix, the tables therefore store one target
per token and one gap per merge. A gap is a label plus the states that lack that transition, which are numbered
to form a contiguous range.

Each word has exactly one accepted path, found byte by byte: try the new byte as the last transition and, if that
transition is missing, use its gap to look up the replacement added by the same gadget.
"""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_START_STATE = 0
_NO_GAP = -1

# Below this many unfinished words, a scalar loop is faster than vectorized operations.
_MIN_LANES = 24


@dataclass(frozen=True)
class TokenAutomaton:
    """DFA transition tables. The transition from ``state`` on ``token`` has the key ``token * n_states + state``.

    ``gap_edges`` splits the keys into ranges. For each range that is a gap, ``replacements`` holds the next token to try.
    """

    byte_tokens: np.ndarray
    token_lengths: np.ndarray
    targets: np.ndarray
    n_states: int
    gap_edges: np.ndarray
    replacements: np.ndarray

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty words ``data[offsets[i]:offsets[i + 1]]``, returning tokens and per-word token offsets."""
        last_tokens = self._last_tokens(data, offsets)
        is_token_end = np.zeros(len(data), bool)
        positions, starts = offsets[1:] - 1, offsets[:-1]
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self.token_lengths[last_tokens[positions]]
            positions, starts = (
                positions[positions >= starts],
                starts[positions >= starts],
            )
        token_ends = np.flatnonzero(is_token_end)
        return last_tokens[token_ends], np.searchsorted(token_ends, offsets)

    def _last_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each byte, return the last token in the encoding of the word prefix that ends at that byte."""
        last_tokens = self.byte_tokens[data]
        prev_states = np.full(len(data), _START_STATE, np.int32)
        positions, ends = offsets[:-1] + 1, offsets[1:]
        while len(positions) >= _MIN_LANES:
            positions, ends = positions[positions < ends], ends[positions < ends]
            prev_states[positions] = self.targets[last_tokens[positions - 1]]
            pending = positions
            tokens = last_tokens[positions]
            while len(pending):
                keys = (
                    tokens * self.n_states
                    + prev_states[pending + 1 - self.token_lengths[tokens]]
                )
                tokens = self._replacements_for(keys)
                in_gap = np.flatnonzero(tokens != _NO_GAP)
                pending, tokens = pending[in_gap], tokens[in_gap]
                last_tokens[pending] = tokens
            positions = positions + 1
        for start, end in zip(positions.tolist(), ends.tolist(), strict=True):
            self._finish_word(
                memoryview(last_tokens), memoryview(prev_states), range(start, end)
            )
        return last_tokens

    def _replacements_for(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's replacement token, deduplicating first because words share most transitions."""
        encoded_keys = pa.array(keys).dictionary_encode()
        replacements = self.replacements[
            np.searchsorted(self.gap_edges, encoded_keys.dictionary.to_numpy(), "right")
        ]
        return replacements.take(encoded_keys.indices.to_numpy())

    def _finish_word(
        self, last_tokens: memoryview, prev_states: memoryview, positions: range
    ) -> None:
        tables = self.targets, self.token_lengths, self.gap_edges, self.replacements
        targets, lengths, gap_edges, replacements = map(memoryview, tables)
        for pos in positions:
            prev_states[pos] = targets[last_tokens[pos - 1]]
            token = last_tokens[pos]
            while token != _NO_GAP:
                last_tokens[pos] = token
                key = token * self.n_states + prev_states[pos + 1 - lengths[token]]
                token = replacements[bisect_right(gap_edges, key)]


def compile_merges(
    labels: Sequence[bytes], merges: Iterable[tuple[int, int, int]]
) -> TokenAutomaton:
    """Build the automaton from each token's bytes (``labels``) and (left, right, merged) merges in priority order."""
    byte_tokens = {
        label[0]: token for token, label in enumerate(labels) if len(label) == 1
    }
    if len(byte_tokens) < 256:
        raise ValueError("the vocabulary must have a token for every byte")
    builder = _AutomatonBuilder(byte_tokens.values())
    for merge in merges:
        builder.apply_gadget(*merge)

    state_ids, sizes = builder.ranges()
    targets = np.zeros(len(labels), np.int64)
    targets[list(builder.targets)] = state_ids[list(builder.targets.values())]
    _, right_tokens, merged_tokens = (
        np.array(builder.merges[1:], np.int64).reshape(-1, 3).T
    )
    gap_starts = right_tokens * len(state_ids) + state_ids[1:]
    order = np.argsort(gap_starts)
    replacements = np.full(2 * len(order) + 1, _NO_GAP)
    replacements[1::2] = merged_tokens[order]
    return TokenAutomaton(
        byte_tokens=np.array([byte_tokens[byte] for byte in range(256)]),
        token_lengths=np.array([len(label) for label in labels]),
        targets=targets,
        n_states=len(state_ids),
        gap_edges=np.column_stack([gap_starts, gap_starts + sizes[1:]])[order].ravel(),
        replacements=replacements,
    )


class _AutomatonBuilder:
    """Build the automaton incrementally. Each gadget is identified by the id of the state it created."""

    def __init__(self, byte_tokens: Iterable[int]):
        self.targets = dict.fromkeys(byte_tokens, _START_STATE)
        self.first_targets = dict(self.targets)
        self.known = set(self.targets)
        self.merges: list[tuple[int, int, int] | None] = [None]
        self.copied_from = [_START_STATE]
        self.gadget_of_pair: dict[tuple[int, int], int] = {}
        self.gadget_of_token: dict[int, int] = {}

    def apply_gadget(self, left: int, right: int, merged: int) -> None:
        """Apply a merge. Transitions are unchanged if no path ``left right`` remains after earlier merges."""
        if not self.known >= {left, right}:
            raise ValueError(
                f"the merge into token {merged} comes before the merge that makes one of its parts"
            )
        self.known.add(merged)
        if (
            left not in self.targets
            or right not in self.targets
            or not self._has_arc(self.targets[left], right)
        ):
            return
        new_state = len(self.merges)
        self.merges.append((left, right, merged))
        self.copied_from.append(self.targets[left])
        self.gadget_of_pair[left, right] = self.gadget_of_token[merged] = new_state
        self.targets[merged] = self.first_targets[merged] = self.targets[right]
        self.targets[left] = new_state

    def _has_arc(self, state: int, token: int) -> bool:
        """Return whether ``state`` has a transition on ``token``.

        A merged token only has transitions from states that had one on its left token at the time of the merge.
        """
        max_gadget = len(self.merges)
        while not self._lost_arc(state, token, max_gadget):
            if token not in self.gadget_of_token:
                return True
            max_gadget = self.gadget_of_token[token]
            token = self.merges[max_gadget][0]
        return False

    def _lost_arc(self, state: int, token: int, max_gadget: int) -> bool:
        """Return whether a gadget up to ``max_gadget`` removed the transition from this state or one it was copied from."""
        while state != _START_STATE:
            left = self.merges[state][0]
            if self.gadget_of_pair.get((left, token), max_gadget + 1) <= min(
                state, max_gadget
            ):
                return True
            state = self.first_targets[left]
        return False

    def ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return preorder state ids, where each state is directly followed by all its copies, and the subtree sizes."""
        sizes = [1] * len(self.merges)
        state_ids = [_START_STATE] * len(self.merges)
        for state in range(len(sizes) - 1, _START_STATE, -1):
            sizes[self.copied_from[state]] += sizes[state]
        next_offsets = [1] * len(sizes)
        for state, parent in enumerate(self.copied_from[1:], 1):
            state_ids[state] = state_ids[parent] + next_offsets[parent]
            next_offsets[parent] += sizes[state]
        return np.array(state_ids), np.array(sizes)
