"""Encode the same texts with a byte-level BPE tokenizer (A) and a SentencePiece tokenizer (B).

Neither produces tokens that span a word and the space before the next word. Texts are therefore split at those
boundaries, and each distinct word is encoded once per library instead of at every occurrence.
"""

import os
from collections.abc import Iterable
from itertools import repeat
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from schemewatch.llm.batches import decode_texts
from schemewatch.llm.lockstep import EncodedBlock
from schemewatch.llm.vocabulary import Vocabulary

REMEMBERED_BYTES = 2**22
WORDS_PER_RUN = 32
_SPACE_MARK = "▁"
_SPACE = ord(" ")
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def _piece_bytes(model: SentencePieceProcessor, number: int) -> bytes:
    piece = model.id_to_piece(number)
    return (
        bytes.fromhex(piece[3:5])
        if model.is_byte(number)
        else piece.replace(_SPACE_MARK, " ").encode()
    )


def _find_word_boundaries(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets where both tokenizers always split: text boundaries and single spaces before a visible character."""
    codes = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_visible = (codes > _SPACE) & ~np.isin(codes, _WHITESPACE_LEAD_BYTES)
    is_boundary[1:-2] = (
        (codes[:-2] != _SPACE) & (codes[1:-1] == _SPACE) & is_visible[2:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _byte_offsets(values: pa.Array) -> np.ndarray:
    """Return each value's start offset in the concatenated bytes, followed by the total length."""
    return np.append(0, np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64))


def _split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _join_word_runs(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Concatenate words into runs of up to WORDS_PER_RUN, and return the runs and their word counts.

    Words are only joined where the token boundary between them is preserved.
    """
    data = b"".join(words.to_numpy(zero_copy_only=False))
    offsets = _byte_offsets(words)
    starts_run = ~np.isin(
        offsets, _find_word_boundaries(data, offsets[:0]), kind="table"
    )
    starts_run[::WORDS_PER_RUN] = True
    return _split_at_offsets(data, offsets[starts_run]), np.diff(
        np.flatnonzero(starts_run)
    )


class TokenizerPair(NamedTuple):
    """Both serialised models and their token bytes, held in memory so that executors do not need the model files."""

    a_model: str
    b_model: bytes
    a_tokens: list[bytes]
    b_tokens: list[bytes]

    @classmethod
    def from_files(
        cls, byte_level_json: str | Path, sentencepiece_model: str | Path
    ) -> "TokenizerPair":
        """Load both models. Raise ValueError unless A is plain byte-level BPE and B has no multi-word pieces."""
        b_model = Path(sentencepiece_model).read_bytes()
        processor = SentencePieceProcessor(model_proto=b_model)
        b_tokens = [
            _piece_bytes(processor, piece_id) for piece_id in range(len(processor))
        ]
        if any(b" " in token.lstrip(b" ") for token in b_tokens):
            raise ValueError(
                f"{sentencepiece_model} has pieces that span several words"
            )
        a_tokens = Vocabulary.from_file(byte_level_json).contents_by_id()
        return cls(
            Path(byte_level_json).read_text(encoding="utf-8"),
            b_model,
            a_tokens,
            b_tokens,
        )


class PairEncoder:
    """A per-task encoder for both tokenizers that caches token ids for up to REMEMBERED_BYTES of words."""

    def __init__(self, tokenizers: TokenizerPair) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._byte_level = Tokenizer.from_str(tokenizers.a_model)
        self._byte_level.encode_special_tokens = True
        self._byte_level.no_truncation()
        self._byte_level.no_padding()
        self._pieces = SentencePieceProcessor(model_proto=tokenizers.b_model)
        self._tokens = [
            pa.array(tokens, pa.binary())
            for tokens in (tokenizers.a_tokens, tokenizers.b_tokens)
        ]
        self._forget()

    def _forget(self) -> None:
        self._numbers, self._bytes = {}, 0
        self._ids, self._faithful = [pa.array([], _TOKEN_IDS_TYPE)] * 2, np.zeros(
            0, bool
        )

    def _encoded(self, segments: pa.Array) -> tuple[list[pa.ListArray], np.ndarray]:
        """Return both tokenizers' ids for space-prefixed segments, and a mask of the segments both encode losslessly."""
        texts = decode_texts(segments)
        a_ids = [
            encoding.ids
            for encoding in self._byte_level.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        encodings = [
            pa.array(a_ids, _TOKEN_IDS_TYPE),
            pa.array(
                self._pieces.encode([text[1:] for text in texts], num_threads=1),
                _TOKEN_IDS_TYPE,
            ),
        ]
        is_lossless = np.ones(len(texts), bool)
        for ids, tokens in zip(encodings, self._tokens, strict=True):
            decoded = pc.binary_join(
                pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.values)), b""
            )
            is_lossless &= pc.equal(decoded, segments).to_numpy(zero_copy_only=False)
        return encodings, is_lossless

    def _remember(
        self,
        words: pa.Array,
        encodings: Iterable[pa.ListArray],
        is_lossless: np.ndarray,
    ) -> range:
        cache_indices = range(len(self._numbers), len(self._numbers) + len(words))
        self._numbers.update(
            zip(words.to_numpy(zero_copy_only=False), cache_indices, strict=True)
        )
        self._ids = [
            pa.concat_arrays(pair) for pair in zip(self._ids, encodings, strict=True)
        ]
        self._faithful, self._bytes = (
            np.append(self._faithful, is_lossless),
            self._bytes + words.total_values_length,
        )
        return cache_indices

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache new words, and return their cache indices.

        Library call overhead exceeds the cost of encoding a word, so words are batched into runs and the ids are then
        split by byte length. This requires a lossless encoding; any other run falls back to per-word encoding.
        """
        runs, run_sizes = _join_word_runs(words)
        encodings, is_lossless = self._encoded(runs)
        is_splittable = np.repeat(is_lossless, run_sizes)
        cache_indices = np.empty(len(words), np.int64)
        splittable_words = words.filter(is_splittable)
        fallback_words = words.filter(~is_splittable)

        def split_ids_by_word(
            ids_by_run: pa.ListArray, tokens: pa.Array
        ) -> pa.ListArray:
            ids = ids_by_run.filter(is_lossless).flatten()
            return pa.ListArray.from_arrays(
                np.searchsorted(
                    _byte_offsets(tokens.take(ids)), _byte_offsets(splittable_words)
                ),
                ids,
            )

        cache_indices[is_splittable] = self._remember(
            splittable_words,
            map(split_ids_by_word, encodings, self._tokens),
            np.ones(len(splittable_words), bool),
        )
        if len(fallback_words):
            cache_indices[~is_splittable] = self._remember(
                fallback_words, *self._encoded(fallback_words)
            )
        return cache_indices

    def _numbered(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding any cache misses. `words` must be distinct."""
        if self._bytes > REMEMBERED_BYTES:
            self._forget()
        cache_indices = np.fromiter(
            map(self._numbers.get, words.to_numpy(zero_copy_only=False), repeat(-1)),
            np.int64,
        )
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = self._learn(words.take(misses))
        return cache_indices

    def encode(self, texts: list[bytes]) -> tuple[EncodedBlock, EncodedBlock]:
        """Encode each text, prefixed with a space, with both tokenizers.

        A text yields no tokens if it is empty or if either tokenizer cannot encode it losslessly.
        """
        data = b"".join(b" " + text for text in texts)
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = _split_at_offsets(data, word_offsets).dictionary_encode()
        cache_indices = self._numbered(words.dictionary)[words.indices.to_numpy()]

        first_word_idx = np.searchsorted(word_offsets, text_offsets)
        is_lossless = np.logical_and.reduceat(
            self._faithful[cache_indices], first_word_idx[:-1]
        )
        cache_indices = cache_indices[np.repeat(is_lossless, np.diff(first_word_idx))]
        first_word_idx = np.append(0, np.cumsum(np.diff(first_word_idx) * is_lossless))

        def build_block(ids_by_word: pa.ListArray, tokens: pa.Array) -> EncodedBlock:
            ordered_ids = ids_by_word.take(cache_indices)
            ids = ordered_ids.values.to_numpy()
            ends = np.cumsum(pc.binary_length(tokens).to_numpy()[ids], dtype=np.int64)
            return EncodedBlock(
                ids, ends, ordered_ids.offsets.to_numpy()[first_word_idx]
            )

        return tuple(map(build_block, self._ids, self._tokens))
