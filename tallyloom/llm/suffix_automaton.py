"""Cross-parsing: greedily split a text into the longest phrases found in a reference text."""

from __future__ import annotations

import numpy as np

# Text is split into chunks (lanes) of this many symbols, and parsing is vectorized across them.
_LANE_SIZE = 1024


class CrossParser:
    """A reference text's suffix automaton, stored as a transition table that restarts on mismatch.

    Symbol 0 represents any byte missing from the reference. The first states, one per symbol, mark
    the start of a phrase with that symbol; the automaton's own states follow them.
    """

    def __init__(self, reference: bytes):
        alphabet = sorted(set(reference))
        self._width = len(alphabet) + 1
        self._symbols = np.zeros(256, np.min_scalar_type(self._width))
        self._symbols[alphabet] = np.arange(1, self._width)

        transitions = _build_suffix_automaton(
            self._symbols[np.frombuffer(reference, np.uint8)].tolist()
        )
        num_states = self._width + len(transitions)
        table = np.tile(
            np.arange(self._width, dtype=np.min_scalar_type(num_states)),
            (num_states, 1),
        )
        for state, targets in enumerate(transitions, self._width):
            for symbol, target in targets.items():
                table[state, symbol] = self._width + target
        for symbol, target in transitions[0].items():
            table[symbol] = table[self._width + target]
        self._table = table.ravel()

    def phrase_starts(self, text: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes in `text` that start a phrase in the greedy parse.

        The distances between starts are the longest-match lengths. An unknown byte is its own phrase.
        """
        lanes = np.zeros((-(-len(text) // _LANE_SIZE), _LANE_SIZE), self._symbols.dtype)
        lanes.ravel()[: len(text)] = self._symbols[text]
        states_by_step = np.zeros((_LANE_SIZE + 1, len(lanes)), self._table.dtype)
        for step, symbols in enumerate(np.ascontiguousarray(lanes.T)):
            states_by_step[step + 1] = self._table[
                states_by_step[step] * np.intp(self._width) + symbols
            ]
        states = states_by_step[1:].T.flatten()
        self._mend_seams(memoryview(lanes.ravel()), memoryview(states))
        return states[: len(text)] < self._width

    def _mend_seams(self, symbols: memoryview, states: memoryview) -> None:
        """Correct the states at lane boundaries, since each lane was parsed independently.

        Reparse each lane from the previous lane's final state until the two parses converge.
        """
        table = memoryview(self._table)
        width = self._width
        for boundary in range(_LANE_SIZE, len(symbols), _LANE_SIZE):
            state = states[boundary - 1]
            for position in range(boundary, boundary + _LANE_SIZE):
                state = table[state * width + symbols[position]]
                if state == states[position]:
                    break
                states[position] = state


def _build_suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Return each state's transitions. Paths from state 0 spell substrings (Blumer et al., 1985)."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0

    def add_state(targets: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(targets)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for symbol in text:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = add_state(
            dict(transitions[target]), suffix_links[target], lengths[state] + 1
        )
        while state >= 0 and transitions[state].get(symbol) == target:
            transitions[state][symbol] = clone
            state = suffix_links[state]
        suffix_links[target] = suffix_links[last] = clone
    return transitions
