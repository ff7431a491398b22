"""Cross parsing: greedily split texts into the longest phrases that occur in a language's reference text."""

from __future__ import annotations

import numpy as np

# Terminates each text in a stream. This byte never occurs in valid UTF-8.
END_OF_TEXT = 0xFF

_UNSEEN, _END = 0, 1
_LANE_BYTES = 2000


class SuffixAutomaton:
    """The minimal automaton that accepts every substring of a reference text (Blumer et al., 1985)."""

    def __init__(self, reference_text: bytes):
        transitions = _build_transitions(reference_text)
        self.specimen_length = len(reference_text)
        self.seen_bytes = np.array(sorted(transitions[0]), np.uint8)
        self._symbols = np.full(256, _UNSEEN, np.uint8)
        self._symbols[self.seen_bytes] = np.arange(len(self.seen_bytes)) + _END + 1
        self._symbols[END_OF_TEXT] = _END
        self._move_counts = np.array([len(state) for state in transitions], np.uint8)
        self._move_symbols = self._symbols[
            [byte for state in transitions for byte in state]
        ]
        self._move_targets = np.array(
            [target for state in transitions for target in state.values()], np.int32
        )

    def phrase_starts(self, stream: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a longest match. A byte not in the reference text is its own phrase.

        The stream is split into lanes that are parsed in one vectorized pass, assuming a phrase starts at each
        lane boundary. Each lane is then re-parsed from the previous lane's final state until the two parses
        converge, which makes the result exact.
        """
        table = self._table()
        symbols = np.pad(
            self._symbols[stream], (0, -len(stream) % _LANE_BYTES), constant_values=_END
        )
        columns = symbols.reshape(-1, _LANE_BYTES).T.copy()
        entries = np.empty(columns.shape, np.int32)
        entry = 0
        for step, column in enumerate(columns):
            entries[step] = entry = table.take((entry >> 1) + column)

        entries = entries.T.ravel()
        entries_view = memoryview(entries)
        table_view = memoryview(table)
        symbols_view = memoryview(symbols)
        pos = 0
        for lane_start in range(_LANE_BYTES, len(stream), _LANE_BYTES):
            pos = max(pos, lane_start)
            while pos < len(stream) and entries_view[pos] != (
                entry := table_view[(entries_view[pos - 1] >> 1) + symbols_view[pos]]
            ):
                entries_view[pos] = entry
                pos += 1
        return (entries[: len(stream)] & 1).astype(bool)

    def _table(self) -> np.ndarray:
        """Build the dense transition table, indexed by state and symbol.

        Each entry packs the next state's row offset with a phrase-start flag in the lowest bit. The table is
        rebuilt on each use so that memory does not grow with the number of languages.
        """
        alphabet_size = len(self.seen_bytes) + _END + 1
        states = np.repeat(np.arange(len(self._move_counts)), self._move_counts)
        entries = self._move_targets * alphabet_size << 1 | (states == 0)
        fallback_row = np.ones(alphabet_size, np.int32)
        fallback_row[_END] = 0
        fallback_row[self._move_symbols[states == 0]] = entries[states == 0]
        table = np.tile(fallback_row, len(self._move_counts))
        table[states * alphabet_size + self._move_symbols] = entries
        return table


def _build_transitions(reference_text: bytes) -> list[dict[int, int]]:
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(
        state_transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in reference_text:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            suffix_links[last] = suffix_links[target] = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = suffix_links[last]
                state = suffix_links[state]
    return transitions
