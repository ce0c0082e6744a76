"""Compile templates with optional, alternative and wildcard regions into one word-level NFA.

Every word of a template is a state (Glushkov's construction), so the automaton has no epsilon
transitions. It runs from all positions in a batch at once: each step advances every active
candidate match by one word, and nearly all candidates fail on the first word.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from dailylake.llm.arrays import counts_to_offsets, concat_ranges, run_offsets
from dailylake.llm.words import LOWER_ALPHANUMERIC, Words

_MARKUP_RE = re.compile(r"(<[\w ]+:\d+>|[][()|])")
_CLOSING_BRACKETS = {"[": "]", "(": ")"}
_ANY_WORD = -1
_START_STATE = 0


class TokenAutomaton:
    """An NFA that accepts word sequences matching any of the given templates."""

    def __init__(self, templates: Sequence[str]):
        self._numbers: dict[str, int] = {}
        self._labels: list[int] = [_ANY_WORD]
        self._follow: list[list[int]] = [[]]
        final_states = [
            self._compile(_symbols(template), {_START_STATE}, closer=None)
            for template in templates
        ]
        first_labels = [self._labels[state] for state in self._follow[_START_STATE]]
        if _ANY_WORD in first_labels or any(
            _START_STATE in states for states in final_states
        ):
            raise ValueError(
                "a template must begin with mandatory wording or a choice of it"
            )

        self._vocabulary = pa.array(list(self._numbers), pa.string())
        self._opens = np.isin(np.arange(len(self._numbers) + 1), first_labels)
        self._wanted = np.array(self._labels)
        self._move_offsets = counts_to_offsets(list(map(len, self._follow)))
        self._moves = np.array(
            [state for states in self._follow for state in states], np.int64
        )
        self._accepted = np.full(len(self._labels), -1)
        for template_id, states in enumerate(final_states):
            self._accepted[list(states)] = template_id

    def matches(self, words: Words) -> np.ndarray:
        """Return sorted matches as three rows: start word index, template index and length.

        Only the longest match is returned for each start position and template.
        """
        symbols = words.places_in(self._vocabulary)
        starts = np.flatnonzero(self._opens[symbols])
        states = np.full(len(starts), _START_STATE)
        match_batches = [np.zeros((3, 0), np.int64)]
        length = 0
        while len(starts):
            has_more = starts + length < words.text_end(starts)
            n_transitions = np.diff(self._move_offsets)[states] * has_more
            starts = np.repeat(starts, n_transitions)
            states = self._moves[
                concat_ranges(self._move_offsets[states], n_transitions)
            ]
            expected = self._wanted[states]
            is_match = (expected == symbols[starts + length]) | (expected == _ANY_WORD)
            candidates = np.unique(
                starts[is_match] * len(self._wanted) + states[is_match]
            )
            starts, states = np.divmod(candidates, len(self._wanted))
            length += 1
            step_results = np.array(
                [starts, self._accepted[states], np.full(len(starts), length)]
            )
            match_batches.append(step_results[:, step_results[1] >= 0])
        matches = np.unique(np.hstack(match_batches), axis=1)
        return matches[:, run_offsets(*matches[:2])[1:] - 1]

    def _compile(
        self, symbols: Iterator[str], entry_states: set[int], closer: str | None
    ) -> set[int]:
        """Compile markup up to ``closer``, starting from ``entry_states``; return the exit states."""
        exit_states, current_states = set(), entry_states
        while (symbol := next(symbols, None)) != closer:
            if symbol in (None, *_CLOSING_BRACKETS.values()):
                raise ValueError("the brackets of a template do not match")
            if symbol == "|":
                exit_states = exit_states | current_states
                current_states = entry_states
            elif symbol in _CLOSING_BRACKETS:
                bypass_states = current_states if symbol == "[" else set()
                current_states = (
                    self._compile(symbols, current_states, _CLOSING_BRACKETS[symbol])
                    | bypass_states
                )
            elif symbol.startswith("<"):
                last_states = current_states
                current_states = set()
                for _ in range(int(symbol[:-1].rpartition(":")[2])):
                    last_states = self._add_state(_ANY_WORD, last_states)
                    current_states |= last_states
            else:
                word_id = self._numbers.setdefault(symbol, len(self._numbers))
                current_states = self._add_state(word_id, current_states)
        return exit_states | current_states

    def _add_state(self, label: int, predecessors: set[int]) -> set[int]:
        state = len(self._labels)
        self._labels.append(label)
        self._follow.append([])
        for predecessor in predecessors:
            self._follow[predecessor].append(state)
        return {state}


def _symbols(template: str) -> Iterator[str]:
    """Tokenize a template into markup symbols and words, normalized like the input text."""
    for index, part in enumerate(_MARKUP_RE.split(template)):
        if index % 2:
            yield part
        else:
            yield from map(
                bytes.decode, part.encode().translate(LOWER_ALPHANUMERIC).split()
            )
