"""Byte-level BPE encoding and decoding that match the output of the `tokenizers` library.

Neither requires a shuffle. Each task collects the uncached words in a block of texts and encodes them together using
a prefix trie.
"""

import unicodedata
from collections.abc import Callable, Iterator
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemewatch.llm.batches import iter_block_slices, decode_texts, text_bytes
from schemewatch.llm.documents import with_derived_columns
from schemewatch.llm.prefix_trie import TrieEncoder
from schemewatch.llm.vocabulary import Vocabulary
from schemewatch.operators.tasks import register_pickle_by_value

ID_BYTES = 4
_ID_TYPES = {True: "binary", False: "array<int>"}
# The byte-level BPE pre-tokenization pattern.
_WORD_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_WORD_CACHE_SIZE = 300_000


def _pretokenize(text: str) -> list[str]:
    """Split text into words. Fall back to `tokenizers` for unassigned code points, as its Unicode tables may differ."""
    if text.isascii() or "Cn" not in map(unicodedata.category, set(text)):
        return _WORD_PATTERN.findall(text, concurrent=False)
    pretokens = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False
    ).pre_tokenize_str(text)
    return [text[start:end] for _, (start, end) in pretokens]


def _unpack_ids(packed: pa.Array) -> pa.ListArray:
    token_counts = pc.binary_length(packed).to_numpy() // ID_BYTES
    return pa.ListArray.from_arrays(
        np.cumsum([0, *token_counts]),
        np.frombuffer(b"".join(packed.to_pylist()), "<i4"),
    )


def _encode_blocks(
    batches: Iterator[pa.Array], vocabulary: Vocabulary, match_specials: bool
) -> Iterator[pa.Array]:
    """Yield the packed token ids of each text, one array per block."""
    special_ids = {
        text: pack("<I", token_id)
        for text, token_id in vocabulary.specials.items()
        if match_specials
    }
    special_pattern = regex.compile(
        f"({'|'.join(map(regex.escape, sorted(special_ids, key=len, reverse=True))) or '(?!)'})"
    )

    def split_words(text: str) -> list[str]:
        return list(
            chain.from_iterable(
                [part] if part in special_ids else _pretokenize(part)
                for part in special_pattern.split(text)
            )
        )

    encoder, word_cache = TrieEncoder(vocabulary), dict(special_ids)
    for texts in batches:
        for block in iter_block_slices(texts):
            if len(word_cache) > _WORD_CACHE_SIZE:
                word_cache = dict(special_ids)
            words_per_text = [split_words(text) for text in decode_texts(texts[block])]
            uncached_words = set(chain.from_iterable(words_per_text)).difference(
                word_cache
            )
            word_cache.update(
                (word.decode(), ids)
                for word, ids in encoder.encode(map(str.encode, uncached_words))
            )
            yield pa.array(
                [
                    b"".join(map(word_cache.__getitem__, words))
                    for words in words_per_text
                ],
                pa.binary(),
            )


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.ListArray], pa.Array]:
    bytes_by_id = vocabulary.contents_by_id()
    token_bytes = pa.array([*bytes_by_id, b""], pa.binary())
    unknown_id = len(bytes_by_id)

    def decode_ids(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = token_bytes.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = np.cumsum(
            [0, *pc.list_value_length(id_lists).fill_null(0).to_numpy()]
        )
        return pa.array(
            decode_texts(
                pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")
            ),
            pa.string(),
        )

    return decode_ids


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    match_specials: bool = True,
) -> DataFrame:
    """Add `token_ids` as an array or, if `packed`, as little-endian 32-bit integers that training jobs can memory-map.

    A null or empty text has no tokens. Special tokens are never inserted, but those that appear literally in a text
    are mapped to their ids unless `match_specials` is False.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            ids if packed else _unpack_ids(ids)
            for ids in _encode_blocks(batches, vocabulary, match_specials)
        )

    register_pickle_by_value()
    return docs.withColumn(
        "token_ids", F.arrow_udf(encode_batches, _ID_TYPES[packed])(text_bytes())
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `decoded_text` from `token_ids`, in array or packed form. Special tokens are included in the output.

    Null decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    decode_ids = _make_decoder(vocabulary)
    packed = dict(df.dtypes)["token_ids"] == _ID_TYPES[True]

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for block in iter_block_slices(ids):
                yield decode_ids(
                    _unpack_ids(ids[block].fill_null(b"")) if packed else ids[block]
                )

    register_pickle_by_value()
    return df.withColumn(
        "decoded_text", F.arrow_udf(decode_batches, "string")("token_ids")
    )


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    match_specials: bool = True,
) -> DataFrame:
    """Encode and then decode in a single UDF, using one Python worker per task instead of two."""
    decode_ids = _make_decoder(vocabulary)
    output_cols = ["token_ids", "decoded_text"]

    def round_trip_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encode_blocks(batches, vocabulary, match_specials):
            id_lists = _unpack_ids(ids)
            yield pa.StructArray.from_arrays(
                [ids if packed else id_lists, decode_ids(id_lists)], output_cols
            )

    register_pickle_by_value()
    result_col = F.arrow_udf(
        round_trip_batches, f"token_ids {_ID_TYPES[packed]}, decoded_text string"
    )(text_bytes())
    return with_derived_columns(
        docs, result_col, lambda result: {name: result[name] for name in output_cols}
    )
