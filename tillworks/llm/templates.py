"""Canonicalize texts into literal tokens and into templates with placeholders for numbers, names and units.

Case, punctuation and whitespace are ignored. A number is a sequence of digits or a number word, a name is a
sequence of capitalized words, and a unit is a currency or percent sign, or a known unit following a number.
Tokens are 64-bit hashes, and each batch of texts is processed as a single array.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np

from tillworks.llm.arrays import to_code_points, splitmix64_finalize

WORD, NUMBER, NAME, UNIT = range(4)

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""
# Units of length, mass, volume, time, speed, temperature, currency and data. Each also matches with a plural "s".
UNITS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches ft foot feet
    yard mile mg g kg milligram gram kilogram ton tonne oz ounce lb pound ml l milliliter liter litre cup pint quart
    gallon sec second min minute h hr hour day week month year mph kph knot degree celsius fahrenheit kelvin
    cent dollar euro yen yuan rupee peso franc percent kb mb gb tb
"""
# Words that are capitalized at the start of a sentence or question and should not be treated as names.
SENTENCE_STARTERS = """
    the an this that these those there each every all some if when while after before how what which who why where
    he she it they we you his her their in on at for of to by with from and but then is are was were do does did
    find calculate compute determine solve suppose let given
"""

_SPACE, _LETTER, _DIGIT, _SIGN, _IDEOGRAPH = range(5)
_UNICODE_PLANE_SIZE = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch of texts, stored as parallel arrays.

    ``symbols`` holds the comparison keys: a word's hash or a placeholder's kind. ``values`` holds the hashes of the
    underlying words. Each token spans words ``[first_word, end_word)`` of the text indexed by ``rows``.
    """

    rows: np.ndarray
    kinds: np.ndarray
    symbols: np.ndarray
    values: np.ndarray
    first_word: np.ndarray
    end_word: np.ndarray


class Canonicaliser:
    """Canonicalizes texts. Create one instance per task to reuse its character lookup tables."""

    def __init__(self) -> None:
        characters = list(map(chr, range(_UNICODE_PLANE_SIZE)))
        self._classes = np.array(list(map(_character_class, characters)), np.uint8)
        self._folded = np.array(
            [ord(character.lower()[0]) for character in characters], np.uint16
        )
        self._powers = self._inverse_powers = np.ones(1, np.uint64)

        units = [*UNITS.split(), *(f"{unit}s" for unit in UNITS.split())]
        lexicon = dict.fromkeys(SENTENCE_STARTERS.split(), WORD) | dict.fromkeys(
            units, UNIT
        )
        lexicon |= dict.fromkeys(NUMBER_WORDS.split(), NUMBER)
        code_points, offsets = to_code_points(list(lexicon), " ")
        hashes = self.span_hashes(code_points, offsets[:-1] + 1, offsets[1:])
        self._listed = np.sort(hashes)
        self._listed_kinds = np.array(list(lexicon.values()), np.uint8)[
            hashes.argsort()
        ]
        self._may_be_listed = np.zeros(_UNICODE_PLANE_SIZE, bool)
        self._may_be_listed[hashes.astype(np.uint16)] = True

    def forms(self, texts: list[str]) -> tuple[Tokens, Tokens]:
        """Return the literal tokens and the template tokens for a batch of texts."""
        code_points, offsets = to_code_points(
            [_normalize_text(text) for text in texts], "\n"
        )
        code_points = np.minimum(code_points, _UNICODE_PLANE_SIZE - 1).astype(np.intp)
        classes = self._classes.take(code_points)
        lowercased = self._folded.take(code_points)
        starts, ends = _token_spans(code_points, classes)
        hashes = self.span_hashes(lowercased, starts, ends)

        token_offsets = np.searchsorted(starts, offsets)
        rows = np.repeat(np.arange(len(texts)), np.diff(token_offsets))
        word_indices = np.arange(len(starts)) - token_offsets.take(rows)
        literal = Tokens(
            rows,
            np.zeros(len(rows), np.uint8),
            hashes,
            hashes,
            word_indices,
            word_indices + 1,
        )

        is_upper = lowercased != code_points
        kinds = self._kinds(
            literal,
            classes.take(starts),
            is_upper.take(starts) & ~is_upper.take(ends - 1),
        )
        separators = code_points.take(starts - 1)
        is_adjacent = (np.roll(ends, 1) + 1 == starts) & (
            (separators == ord(" ")) | (separators == ord("-"))
        )
        return literal, _merge_placeholders(literal, kinds, is_adjacent)

    def span_hashes(
        self, values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Compute a position-independent polynomial hash of each span of ``values`` using a single prefix sum."""
        if len(self._powers) <= len(values):
            capacity = len(values) * 5 // 4 + 1
            self._powers = np.cumprod(np.full(capacity, _HASH_BASE, np.uint64))
            self._inverse_powers = np.cumprod(
                np.full(capacity, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
            )
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[: len(values)], out=prefix_sums[1:])
        return splitmix64_finalize(
            (prefix_sums[ends] - prefix_sums[starts]) * self._inverse_powers[starts]
        )

    def window_hashes(self, tokens: Tokens, length: int) -> np.ndarray:
        """Hash every sliding window of ``length`` symbols, including windows that cross text boundaries."""
        num_windows = max(len(tokens.symbols) - length + 1, 0)
        return self.span_hashes(
            tokens.symbols, slice(0, num_windows), slice(length, length + num_windows)
        )

    def _kinds(
        self, words: Tokens, classes: np.ndarray, is_capitalized: np.ndarray
    ) -> np.ndarray:
        kinds = is_capitalized * np.uint8(NAME)
        kinds[classes == _DIGIT] = NUMBER
        candidates = np.flatnonzero(
            self._may_be_listed.take(words.values.astype(np.uint16))
        )
        lexicon_indices = np.searchsorted(self._listed, words.values[candidates]) % len(
            self._listed
        )
        in_lexicon = self._listed[lexicon_indices] == words.values[candidates]
        kinds[candidates[in_lexicon]] = self._listed_kinds[lexicon_indices[in_lexicon]]

        follows_number = (np.roll(kinds, 1) == NUMBER) & (words.first_word > 0)
        kinds[(kinds == UNIT) & ~follows_number] = WORD
        kinds[classes == _SIGN] = UNIT
        return kinds


def _normalize_text(text: str) -> str:
    return unicodedata.normalize("NFKC", text).replace("ß", "ss")


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return _IDEOGRAPH
    if category == "Sc" or character in "%°":
        return _SIGN
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _SPACE)


def _token_spans(
    code_points: np.ndarray, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets of words, numbers (with inner periods and commas) and single signs or ideographs."""
    between_digits = (
        np.flatnonzero((classes[:-2] == _DIGIT) & (classes[2:] == _DIGIT)) + 1
    )
    classes[
        between_digits[np.isin(code_points[between_digits], [ord("."), ord(",")])]
    ] = _DIGIT
    before, after = classes[:-1], classes[1:]
    is_boundary = (before != after) | (after >= _SIGN)
    return (
        np.flatnonzero(is_boundary & (after != _SPACE)) + 1,
        np.flatnonzero(is_boundary & (before != _SPACE)) + 1,
    )


def _merge_placeholders(
    words: Tokens, kinds: np.ndarray, is_adjacent: np.ndarray
) -> Tokens:
    """Merge adjacent placeholders of the same kind, so "Tom" matches "Mary Ann" and "5" matches "twenty-one"."""
    is_continuation = is_adjacent & (kinds != WORD) & (kinds == np.roll(kinds, 1))
    starts = np.flatnonzero(~is_continuation)
    values = np.add.reduceat(words.values, starts)
    kinds = kinds.take(starts)
    first_word = words.first_word.take(starts)
    end_word = first_word + np.diff(starts, append=len(is_continuation))
    return Tokens(
        words.rows.take(starts),
        kinds,
        np.where(kinds == WORD, values, kinds),
        values,
        first_word,
        end_word,
    )
