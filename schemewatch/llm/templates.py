"""Text templates: lowercased words, with numbers, names, units and pronouns replaced by typed placeholders.

"Ann paid $1,250 for her 3 kg of figs" becomes "<name> paid <number> <unit> for <pronoun> <number> <unit> of figs".
"""

from typing import NamedTuple

import numpy as np

from schemewatch.llm.tokens import (
    DIGIT,
    SYMBOL,
    TITLE,
    UNIT_SIGN,
    RollingHasher,
    Tokens,
    index_in,
    ngram_starts,
    splitmix64,
    tokenize,
)

WORD, NUMBER, NAME, UNIT, PRONOUN = range(5)

# English words that map to a placeholder, plus common sentence starters that must not be treated as names. Digits,
# currency signs and capitalised words are recognised in any language.
KNOWN_WORDS = {
    WORD: """a after an and as at before but by calculate each every find for from given how if in it of on so suppose
        that the then there these this to what when where which while who why with""",
    NUMBER: """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
        seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
        billion dozen half twice""",
    UNIT: """mm cm m km millimeter millimeters centimeter centimeters meter meters kilometer kilometers
        millimetre millimetres centimetre centimetres metre metres kilometre kilometres
        inch inches ft foot feet yard yards mile miles mph acre acres hectare hectares
        mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
        ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
        second seconds minute minutes hour hours day days week weeks month months year years
        cent cents dollar dollars euro euros yen rupee rupees percent degree degrees""",
    PRONOUN: "he she they him her them his hers their",
}
_OPERATORS = tokenize(["+ - − * × / ÷ ^ = < >"]).word
_KNOWN_WORD_TOKENS = tokenize(list(KNOWN_WORDS.values()))
_LISTED_WORDS = _KNOWN_WORD_TOKENS.word
_LISTED_KINDS = np.array(list(KNOWN_WORDS), np.uint8)[_KNOWN_WORD_TOKENS.text_no]


class Template(NamedTuple):
    """The ordered template elements for a batch of texts.

    Each element is a literal word or a placeholder, as given by `kind`. `value` is the hash of its content.
    """

    text_no: np.ndarray
    kind: np.ndarray
    value: np.ndarray

    def symbols(self) -> np.ndarray:
        return np.where(self.kind == WORD, self.value, self.kind)

    def fixed_before(self) -> np.ndarray:
        """Return the number of fixed (non-placeholder) words before each position, followed by the total."""
        return np.concatenate(([0], np.cumsum(self.kind == WORD)))

    def windows(self, length: int, min_fixed: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all sliding windows of `length` elements.

        A window with fewer than `min_fixed` fixed words would match too broadly. It instead gets one hash for each
        way of extending it left and right to reach that count, plus a context-independent hash of its actual values.
        """
        starts = ngram_starts(self.text_no, length)
        hasher = RollingHasher(self.symbols())
        fixed_counts = self.fixed_before()
        is_ambiguous = fixed_counts[starts + length] - fixed_counts[starts] < min_fixed
        specific_starts = starts[~is_ambiguous]
        starts = starts[is_ambiguous]
        results = [
            (specific_starts, hasher(specific_starts, specific_starts + length)),
            (starts, RollingHasher(self.value)(starts, starts + length)),
        ]

        # Pad the fixed-word positions at both ends so that lookups stay in bounds for every window.
        fixed_positions = np.pad(
            np.flatnonzero(self.kind == WORD),
            min_fixed,
            constant_values=(-1, len(self.kind)),
        )
        fixed_start = fixed_counts[starts] + min_fixed
        fixed_end = fixed_counts[starts + length] + min_fixed
        text_start, text_end = np.searchsorted(
            self.text_no, [self.text_no[starts], self.text_no[starts] + 1]
        )
        for n_left in range(min_fixed + 1):
            low = np.minimum(starts, fixed_positions[fixed_start - n_left])
            high = np.maximum(
                starts + length,
                fixed_positions[fixed_start - n_left + min_fixed - 1] + 1,
            )
            is_valid = (
                (fixed_end - fixed_start + n_left <= min_fixed)
                & (low >= text_start)
                & (high <= text_end)
            )
            results.append(
                (
                    starts[is_valid],
                    hasher(low[is_valid], high[is_valid])
                    ^ splitmix64((starts - low)[is_valid]),
                )
            )
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def back_references(self) -> np.ndarray:
        """Return each placeholder's distance to the previous one with the same value, or 0 if there is none.

        Words and pronouns get -1. Two passages have the same distances if and only if one is a one-to-one renaming
        of the other (parameterised matching; Baker, 1993).
        """
        positions = np.flatnonzero((self.kind != WORD) & (self.kind != PRONOUN))
        values = self.value[positions] ^ splitmix64(self.text_no[positions])
        order = np.argsort(values, kind="stable")
        positions = positions[order]
        values = values[order]
        distances = np.full(len(self.kind), -1, np.int32)
        distances[positions] = 0
        distances[positions[1:]] = np.diff(positions) * (values[1:] == values[:-1])
        return distances


def _build_template(
    words: Tokens, names: bool, apart: np.ndarray | bool = False
) -> Template:
    """Build a template, merging adjacent placeholder tokens of the same kind, such as "1,250" or "Mary Ann".

    Tokens flagged in `apart` always start a new element.
    """
    kind = np.full(len(words.word), WORD, np.uint8)
    kind[words.shape == TITLE] = NAME if names else WORD
    kind[words.shape == DIGIT] = NUMBER
    kind[words.shape == UNIT_SIGN] = UNIT
    known_idx = index_in(words.word, _LISTED_WORDS)
    kind[known_idx >= 0] = _LISTED_KINDS[known_idx[known_idx >= 0]]

    is_start = np.ones(len(kind), bool)
    is_start[1:] = (
        (kind[1:] == WORD)
        | (kind[1:] != kind[:-1])
        | (words.text_no[1:] != words.text_no[:-1])
    )
    starts = np.flatnonzero(is_start | apart)
    text_no = words.text_no[starts]
    kind = kind[starts]
    value = RollingHasher(words.word)(starts, np.append(starts, len(is_start))[1:])

    # Move a leading unit sign after its number, so "$5" has the same template as "5 dollars".
    signs = np.flatnonzero(
        (words.shape[starts[:-1]] == UNIT_SIGN)
        & (kind[1:] == NUMBER)
        & (np.diff(text_no) == 0)
    )
    signs = signs[
        (signs == 0)
        | (kind[signs - 1] != NUMBER)
        | (text_no[signs - 1] != text_no[signs])
    ]
    for column in (kind, value):
        column[signs], column[signs + 1] = column[signs + 1], column[signs]
    return Template(text_no, kind, value)


def build_coarse_template(tokens: Tokens, names: bool) -> Template:
    """Build a template without punctuation, so an arithmetic expression or list of numbers is one placeholder."""
    return _build_template(tokens.where(tokens.shape != SYMBOL), names)


def _is_non_punctuation(tokens: Tokens) -> np.ndarray:
    return (tokens.shape != SYMBOL) | (index_in(tokens.word, _OPERATORS) >= 0)


def build_detailed_template(tokens: Tokens, names: bool) -> Template:
    """Build a template that keeps arithmetic operators as words and gives each number its own placeholder."""
    is_numeral = tokens.shape == DIGIT
    keep_mask = _is_non_punctuation(tokens)
    is_continuation = np.zeros(len(is_numeral), bool)
    is_continuation[2:] = is_numeral[:-2] & (tokens.start[2:] - tokens.end[:-2] == 1)
    return _build_template(
        tokens.where(keep_mask), names, apart=(is_numeral & ~is_continuation)[keep_mask]
    )


def build_literal_template(tokens: Tokens) -> Template:
    """Build a template of literal words and arithmetic operators, with no placeholders."""
    words = tokens.where(_is_non_punctuation(tokens))
    return Template(words.text_no, np.full(len(words.word), WORD, np.uint8), words.word)
