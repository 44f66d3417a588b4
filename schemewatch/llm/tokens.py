"""Vectorised tokenisation of a batch of texts into hashed words, numbers and symbols."""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Character classes. A token's shape is the class of its first character, or TITLE for a capitalised word.
SPACE, LOWER, UPPER, DIGIT, IDEOGRAPH, UNIT_SIGN, SYMBOL, TITLE = range(8)

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


class RollingHasher:
    """Hashes any slice of a sequence in constant time. Equal slices have the same hash regardless of position."""

    def __init__(self, values: np.ndarray) -> None:
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.full(len(values), _BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._to_start = np.full(len(values), _INVERSE_BASE, np.uint64).cumprod()

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return splitmix64(
            (self._sums[ends] - self._sums[starts]) * self._to_start[starts]
        )


class Tokens(NamedTuple):
    """The ordered tokens of a batch of texts. `word` holds each token's case-insensitive hash."""

    text_no: np.ndarray
    start: np.ndarray
    end: np.ndarray
    word: np.ndarray
    shape: np.ndarray
    characters: RollingHasher

    def where(self, mask: np.ndarray) -> "Tokens":
        indices = np.flatnonzero(mask)
        return Tokens(*(column[indices] for column in self[:-1]), self.characters)

    def beginnings(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and `length`-character prefix hash of each token longer than `length`."""
        indices = np.flatnonzero(self.end - self.start > length)
        return self.text_no[indices], self.characters(
            self.start[indices], self.start[indices] + length
        )


def ngram_starts(text_no: np.ndarray, length: int) -> np.ndarray:
    """Return the start positions of all n-grams of `length` tokens that lie within a single text."""
    end_text_no = text_no[length - 1 :]
    return np.flatnonzero(text_no[: len(end_text_no)] == end_text_no)


def index_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is absent."""
    return pc.index_in(values, pa.array(value_set)).fill_null(-1).to_numpy()


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return SYMBOL if character == "\n" else SPACE
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return IDEOGRAPH
    if category[0] in "LM":
        return UPPER if character.isupper() else LOWER
    if category[0] == "N":
        return DIGIT
    return UNIT_SIGN if category == "Sc" or character in "%°" else SYMBOL


def tokenize(texts: Sequence[str]) -> Tokens:
    """Split texts into runs of letters, runs of digits, and individual symbols, ideographs and line breaks."""
    texts = [unicodedata.normalize("NFKC", text).replace("ß", "ss") for text in texts]
    code_points = np.frombuffer(
        f"{' '.join(texts)} ".encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    alphabet = np.flatnonzero(np.bincount(code_points))
    kind_lookup = np.zeros(alphabet[-1] + 1, np.uint8)
    hash_lookup = np.zeros(alphabet[-1] + 1, np.uint64)
    kind_lookup[alphabet] = [
        _classify_character(chr(code_point)) for code_point in alphabet
    ]
    hash_lookup[alphabet] = splitmix64(
        np.array([ord(chr(code_point).casefold()[0]) + 1 for code_point in alphabet])
    )

    kind = kind_lookup[code_points]
    group = np.where(kind == UPPER, np.uint8(LOWER), kind)
    is_continuation = (group[1:] == group[:-1]) & (group[1:] <= DIGIT)
    boundaries = np.flatnonzero(np.concatenate(([True], ~is_continuation, [True])))
    non_space_idx = np.flatnonzero(kind[boundaries[:-1]] != SPACE)
    starts = boundaries[non_space_idx]
    ends = boundaries[non_space_idx + 1]

    char_hasher = RollingHasher(hash_lookup[code_points])
    cumulative_token_counts = np.searchsorted(
        starts, np.cumsum([len(text) + 1 for text in texts])
    )
    return Tokens(
        text_no=np.repeat(
            np.arange(len(texts)), np.diff(cumulative_token_counts, prepend=0)
        ),
        start=starts,
        end=ends,
        word=char_hasher(starts, ends),
        shape=np.where(
            (kind[starts] == UPPER) & (kind[starts + 1] == LOWER),
            np.uint8(TITLE),
            kind[starts],
        ),
        characters=char_hasher,
    )
