r"""Split a batch of texts into the pre-tokens that byte-level BPE encodes independently.

The pre-tokens are the matches of the GPT-2 split pattern,

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

computed without a regular expression or a per-character loop. Code points are mapped to character
classes, which also encode the limited lookahead the pattern needs. Each class defines a transition
function of a small finite automaton (DFA). Function composition is associative, so a prefix scan
with doubling strides gives the state at every position. The state and class together determine
where a pre-token starts.
"""

from itertools import product

import numpy as np
import pyarrow as pa

from pricelake.llm import batches

# The code points with Unicode's White_Space property.
WHITE_SPACE = [
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]
# Contraction suffixes, without the leading apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# The last four classes encode lookahead: a space or other whitespace followed by non-whitespace,
# and an apostrophe followed by a one- or two-letter contraction suffix.
_CHAR_CLASSES = range(8)
_LETTER, _NUMBER, _SYMBOL, _WHITE, _LAST_SPACE, _LAST_WHITE, _OPENS_ONE, _OPENS_TWO = (
    _CHAR_CLASSES
)

# Each of the first four states represents a run of the character class with the same value.
_STATES = range(8)
(
    _IN_LETTERS,
    _IN_NUMBERS,
    _IN_SYMBOLS,
    _IN_WHITE,
    _SPACED,
    _BETWEEN,
    _OWES_ONE,
    _OWES_TWO,
) = _STATES


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state, and whether a character of ``char_class`` starts a pre-token."""
    if char_class == _LETTER and state in (_OWES_ONE, _OWES_TWO):
        return (_BETWEEN if state == _OWES_ONE else _OWES_ONE), False
    if char_class in (_LETTER, _NUMBER, _SYMBOL):
        return char_class, state not in (char_class, _SPACED)
    if char_class == _WHITE:
        return _IN_WHITE, state != _IN_WHITE
    if char_class in (_LAST_SPACE, _LAST_WHITE):
        return (_SPACED if char_class == _LAST_SPACE else _BETWEEN), True
    if state in (_IN_SYMBOLS, _SPACED):
        return _IN_SYMBOLS, False
    return (_OWES_ONE if char_class == _OPENS_ONE else _OWES_TWO), True


class Pretokenizer:
    """A vectorised GPT-2 pre-tokenizer backed by about 1 MB of DFA lookup tables."""

    def __init__(self):
        self._class_of = np.where(
            batches.code_point_table("utf8_is_alpha"), _LETTER, _SYMBOL
        )
        self._class_of = self._class_of.astype(np.uint8)
        self._class_of[batches.code_point_table("utf8_is_numeric")] = _NUMBER
        self._class_of[WHITE_SPACE] = _WHITE
        self._begins = np.array(
            [
                [_transition(state, char_class)[1] for char_class in _CHAR_CLASSES]
                for state in _STATES
            ]
        )

        # A transition function is a tuple of next states. All compositions are indexed, with the
        # constant functions first so that each one's index equals its target state.
        transitions = [
            tuple(_transition(state, char_class)[0] for state in _STATES)
            for char_class in _CHAR_CLASSES
        ]
        functions = _composition_closure(
            [*((state,) * len(_STATES) for state in _STATES), *transitions]
        )
        self._function_of = np.uint8(
            [functions.index(function) for function in transitions]
        )
        self._composed = np.uint8(
            [
                [functions.index(_compose(first, second)) for second in functions]
                for first in functions
            ]
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the UTF-8 pre-tokens of all ``texts`` in order, and each text's offset into them."""
        code_points, text_offsets = batches.code_points(texts)
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[text_offsets] = True
        classes = self._classify(code_points, is_text_boundary)
        states = self._states_before(classes, np.flatnonzero(is_text_boundary[:-1]))
        boundaries = np.flatnonzero(
            np.append(_look_up(self._begins, states, classes), True)
        )

        data, _ = batches.flatten_bytes(texts)
        pretokens = batches.unflatten_bytes(
            data, batches.character_offsets(data)[boundaries]
        )
        return pretokens, np.searchsorted(boundaries, text_offsets)

    def _classify(
        self, code_points: np.ndarray, is_text_boundary: np.ndarray
    ) -> np.ndarray:
        """Return the character class of each code point. Lookahead stops at text boundaries."""
        classes = self._class_of.take(code_points)
        is_whitespace = classes == _WHITE
        run_ends = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
        )
        classes[run_ends] = np.where(
            code_points[run_ends] == ord(" "), _LAST_SPACE, _LAST_WHITE
        )

        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            classes[matches] = _OPENS_ONE if len(suffix) == 1 else _OPENS_TWO
        return classes

    def _states_before(
        self, classes: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        scan = self._function_of.take(classes)
        scan[text_starts] = self._composed[_BETWEEN, scan[text_starts]]
        # A constant function is independent of earlier input, so the scan converges in a few steps.
        stride = 1
        while scan.max(initial=0) >= len(_STATES):
            scan[stride:] = _look_up(self._composed, scan[:-stride], scan[stride:])
            stride *= 2
        states = np.roll(scan, 1)
        states[text_starts] = _BETWEEN
        return states


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows.astype(np.uint16) * table.shape[1] + columns)


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _composition_closure(functions: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Return the distinct ``functions`` in order, followed by all their other compositions."""
    composed = (
        _compose(first, second) for first, second in product(functions, repeat=2)
    )
    expanded = list(dict.fromkeys([*functions, *composed]))
    return expanded if expanded == functions else _composition_closure(expanded)
