"""Regex-free pre-tokenisation: splits texts into the pieces that BPE encodes separately.

The rules form a finite automaton in which each character maps to a state transition function. Function composition
is associative, so a parallel prefix scan over whole arrays yields the state before every character.
"""

from collections.abc import Callable
from enum import IntEnum

import numpy as np

from stayline.llm.characters import LETTER, NUMBER, OTHER, SPACE, character_classes

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# The input alphabet is the four character classes plus these symbols, which encode the required lookahead.
LEADING_BLANK, LAST_SPACE, SHORT_CONTRACTION, LONG_CONTRACTION = range(4, 8)
NUM_SYMBOLS = 8

State = IntEnum(
    "State",
    "FRESH SIGNS LETTERS NUMBERS SPACES AFTER_BLANK ONE_TO_GO TWO_TO_GO",
    start=0,
)


def spaced_pieces(state: State, symbol: int) -> tuple[State, bool]:
    """Return the next state and whether the character starts a new piece.

    A piece is an English contraction; a run of letters, numbers or other characters, each with one optional
    leading space; or a run of whitespace, excluding its last character if more text follows.
    """
    if state == State.TWO_TO_GO:
        return State.ONE_TO_GO, False
    if state == State.ONE_TO_GO:
        return State.FRESH, False
    if symbol == LEADING_BLANK:
        return State.AFTER_BLANK, True
    if symbol == LAST_SPACE:
        return State.FRESH, True
    if symbol in (SHORT_CONTRACTION, LONG_CONTRACTION):
        if state in (State.SIGNS, State.AFTER_BLANK):
            return State.SIGNS, False
        return State.ONE_TO_GO if symbol == SHORT_CONTRACTION else State.TWO_TO_GO, True
    next_state = {
        OTHER: State.SIGNS,
        LETTER: State.LETTERS,
        NUMBER: State.NUMBERS,
        SPACE: State.SPACES,
    }[symbol]
    return next_state, state not in (next_state, State.AFTER_BLANK)


def bare_pieces(state: State, symbol: int) -> tuple[State, bool]:
    """Like ``spaced_pieces``, but every digit and every whitespace character is a separate piece."""
    is_standalone = symbol in (NUMBER, SPACE, LEADING_BLANK, LAST_SPACE)
    return (State.FRESH, True) if is_standalone else spaced_pieces(state, symbol)


def _compose_transitions(first: tuple, second: tuple) -> tuple:
    return tuple(second[state] for state in first)


class Pretokeniser:
    """Table-driven automaton. Symbols from ``NUM_SYMBOLS`` upwards mark the start of a text and reset the state."""

    def __init__(self, step: Callable[[State, int], tuple[State, bool]]):
        step_table = [
            [step(state, symbol) for state in State] for symbol in range(NUM_SYMBOLS)
        ]
        step_table += [
            [step(State.FRESH, symbol)] * len(State) for symbol in range(NUM_SYMBOLS)
        ]
        symbol_transitions = [tuple(state for state, _ in row) for row in step_table]

        transitions = list(dict.fromkeys(symbol_transitions))
        for transition in transitions:
            transitions += sorted(
                {
                    _compose_transitions(transition, other)
                    for other in symbol_transitions
                }
                - set(transitions)
            )
        transition_ids = {
            transition: index for index, transition in enumerate(transitions)
        }

        self.classes = character_classes()
        self.function_of = np.array(
            [transition_ids[transition] for transition in symbol_transitions], np.int32
        )
        self.composed = np.array(
            [
                [transition_ids[_compose_transitions(a, b)] for b in transitions]
                for a in transitions
            ],
            np.int32,
        )
        self.starts_piece = np.array(
            [
                [row[transition[State.FRESH]][1] for row in step_table]
                for transition in transitions
            ]
        )

    def boundaries(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start offset of each piece in a batch of texts, followed by the end offset of the last one."""
        symbols = self._symbols(code_points, offsets)
        prefix_transitions = self._scan(self.function_of.take(symbols[:-1]))
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = self.starts_piece.take(
            prefix_transitions * (2 * NUM_SYMBOLS) + symbols[1:]
        )
        return np.flatnonzero(is_boundary)

    def _symbols(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        symbols = self.classes.take(code_points)
        is_inner_non_space = np.append(symbols != SPACE, False)
        is_inner_non_space[offsets] = False
        last_spaces = np.flatnonzero((symbols == SPACE) & is_inner_non_space[1:])
        symbols[last_spaces] = np.where(
            code_points[last_spaces] == ord(" "), LEADING_BLANK, LAST_SPACE
        )

        apostrophes = np.flatnonzero(code_points == ord("'"))
        remaining_chars = (
            offsets[np.searchsorted(offsets, apostrophes, "right")] - apostrophes - 1
        )
        for suffix in CONTRACTIONS:
            matches = apostrophes[remaining_chars >= len(suffix)]
            for distance, letter in enumerate(suffix, 1):
                matches = matches[code_points[matches + distance] == ord(letter)]
            symbols[matches] = (
                SHORT_CONTRACTION if len(suffix) == 1 else LONG_CONTRACTION
            )

        symbols[offsets[offsets < len(code_points)]] |= NUM_SYMBOLS
        return symbols

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Return the composition of every prefix (an inclusive scan), using two table lookups per element in total."""
        if len(transitions) < 2:
            return transitions
        prefixes = transitions.copy()
        prefixes[1::2] = self._scan(
            self._compose(transitions[:-1:2], transitions[1::2])
        )
        prefixes[2::2] = self._compose(prefixes[1:-1:2], transitions[2::2])
        return prefixes

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.composed.take(first * len(self.composed) + second)
