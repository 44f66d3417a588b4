"""Deduplicate passages using sliding spans of sentences.

Every span of a few consecutive sentences is hashed. Hashes are deduplicated map-side within each block of texts, so
even a passage shared by a third of all documents emits one hash per block. A single shuffle compares first occurrences
across blocks. Only the duplicates are joined back to their documents, where the sentences they cover are removed.

A passage that starts or ends mid-sentence may contain no such span, so fixed-size word windows are also used as spans.
They are selected by winnowing (Schleimer et al., 2003): every long passage contains a window that is selected
regardless of the passage's position.
"""

import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemewatch.llm.batches import iter_block_slices, decode_texts, text_bytes
from schemewatch.llm.documents import DOCUMENT_KEY, document_key, with_findings
from schemewatch.llm.tokens import splitmix64
from schemewatch.operators.tasks import Columns, map_batches, register_pickle_by_value

COMBINED_BYTES = 2**23
# Segments keep their trailing whitespace, so concatenating them reproduces the text.
_SENTENCE_END = re.compile(r"""([.!?…]["'”’)\]]*\s+|[\n。！？]\s*)""")
_CLAUSE_END = re.compile(r"([,;:|]\s+)")
_WORD = re.compile(r"\s*(\S+)\s*")
_AVG_WORDS_PER_CHUNK = 8
_WINDOW_SEED = 1
# The UTF-8 lead bytes of Chinese and Japanese characters.
_CJK_LEAD_BYTES = bytes(range(0xE3, 0xEA))
_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "sentences": pa.int64(),
        "ranges": pa.list_(pa.list_(pa.int32())),
    }
)


def _split_after(delimiter: re.Pattern, text: str) -> Iterator[str]:
    parts = delimiter.split(text)
    return filter(None, map(str.__add__, parts[::2], [*parts[1::2], ""]))


def _split_content_defined(text: str, max_words: int) -> Iterator[str]:
    """Split after words selected by hash, so that chunk boundaries do not depend on a passage's position.

    Any `max_words` consecutive words without such a boundary are split after the rightmost word with the minimum hash.
    """
    words = list(_WORD.finditer(text))
    hashes = [zlib.crc32(word[1].lower().encode()) for word in words]
    boundaries = [
        i for i, value in enumerate(hashes) if value % _AVG_WORDS_PER_CHUNK == 0
    ]
    fallback_boundaries = {
        min(reversed(range(start, start + max_words)), key=hashes.__getitem__)
        for prev_boundary, next_boundary in pairwise([-1, *boundaries, len(words)])
        for start in range(prev_boundary + 1, next_boundary - max_words + 1)
    }
    offsets = [words[i].end() for i in sorted([*boundaries, *fallback_boundaries])]
    return (
        text[start:end]
        for start, end in zip([0, *offsets], [*offsets, len(text)], strict=True)
        if start < end
    )


@dataclass(frozen=True)
class SpanRule:
    """Settings for splitting text into spans.

    A span has `span_sentences` sentences and is extended until it has `min_words`, as short spans recur by chance.
    Sentences longer than `run_on_words` are split into chunks of at most that length, to handle text with few full
    stops. A duplicate of at least `2 * window_words - 1` words is detected regardless of sentence boundaries, and fewer
    than `window_words` words remain at either end of it.
    """

    span_sentences: int = 3
    min_words: int = 16
    run_on_words: int = 24
    window_words: int = 26

    def sentences(self, text: str) -> Iterator[str]:
        for sentence in _split_after(_SENTENCE_END, text):
            if not self._runs_on(sentence):
                yield sentence
                continue
            for clause in _split_after(_CLAUSE_END, sentence):
                yield from (
                    _split_content_defined(clause, self.run_on_words)
                    if self._runs_on(clause)
                    else (clause,)
                )

    def _runs_on(self, segment: str) -> bool:
        return (
            len(segment) > 2 * self.run_on_words
            and len(segment.split()) > self.run_on_words
        )

    def spans(self, word_counts: Iterable[int]) -> list[tuple[int, int]]:
        """Return spans as [start, end) sentence indices. Together they cover any text of at least `min_words`."""
        word_offsets = list(accumulate(word_counts, initial=0))
        ends = (
            max(
                start + self.span_sentences,
                bisect_left(word_offsets, word_offset + self.min_words),
            )
            for start, word_offset in enumerate(word_offsets)
        )
        spans = list(enumerate(end for end in ends if end < len(word_offsets)))
        start, end = spans[-1] if spans else (0, 0)
        if end < len(word_offsets) - 1 and word_offsets[-1] >= self.min_words:
            spans.append((start, len(word_offsets) - 1))
        return spans

    def windows(self, normalised: bytes) -> list[tuple[int, int, int]]:
        """Select the window with the rightmost minimum hash from every `window_words` consecutive windows.

        `normalised` must have one space after each word. Each window is returned as the index of its first word and its
        [start, end) byte offsets. There are no gaps between the selected windows.
        """
        size = self.window_words
        offsets = np.flatnonzero(np.frombuffer(b" " + normalised, np.uint8) == ord(" "))
        count = len(offsets) - size
        if count < size:
            return []
        uint64_view = np.ndarray(
            len(normalised), "<u8", normalised + bytes(7), strides=1
        )
        # The low 32 bits hold the reversed window index, so each minimum also encodes its position.
        min_hashes = (
            splitmix64(uint64_view[offsets[:count]]) << 32
            | np.arange(count, dtype=np.uint64)[::-1]
        )
        covered = 1
        while step := min(covered, size - covered):
            min_hashes = np.minimum(min_hashes[step:], min_hashes[:-step])
            covered = covered + step
        selected = np.flatnonzero(np.bincount(count - 1 - min_hashes.astype(np.uint32)))
        return list(
            zip(
                selected.tolist(),
                offsets[selected].tolist(),
                offsets[selected + size].tolist(),
                strict=True,
            )
        )


def _normalise_sentences(sentences: Iterable[str]) -> list[bytes]:
    """Lowercase and encode the sentences, with one space after each word."""
    return [
        " ".join([*sentence.lower().split(), ""]).encode() for sentence in sentences
    ]


def _build_spans(sentences: list[bytes], rule: SpanRule) -> list[tuple[int, int]]:
    """Build spans from normalised sentences. Chinese and Japanese have no spaces, so each character counts as a word."""
    return rule.spans(
        [
            sentence.count(b" ")
            + len(sentence)
            - len(sentence.translate(None, _CJK_LEAD_BYTES))
            for sentence in sentences
        ]
    )


def _hash_spans(text: str, rule: SpanRule) -> bytes:
    """Hash each span, ignoring case and spacing. Uses 128 bits, since 64 would collide in a large corpus."""
    sentences = _normalise_sentences(rule.sentences(text))
    normalised = b"".join(sentences)
    offsets = list(accumulate(map(len, sentences), initial=0))
    spans = _build_spans(sentences, rule)
    span_hashes = [
        xxhash.xxh3_128_digest(normalised[offsets[start] : offsets[end]])
        for start, end in spans
    ]
    # Use a separate seed so that a window with the same words as a sentence span does not count as its duplicate.
    window_hashes = [
        xxhash.xxh3_128_digest(normalised[start:end], _WINDOW_SEED)
        for _, start, end in rule.windows(normalised)
    ]
    return b"".join(span_hashes + window_hashes)


def _extract_block_spans(
    keys: pa.StructArray, texts: pa.Array, rule: SpanRule
) -> Columns:
    """Return the spans of the block's distinct documents. Duplicate spans within the block get a null hash."""
    index_by_key = {tuple(key.values()): i for i, key in enumerate(keys.to_pylist())}
    sorted_indices = [index_by_key[key] for key in sorted(index_by_key)]
    doc_hashes = [
        _hash_spans(text, rule) for text in decode_texts(texts.take(sorted_indices))
    ]
    counts = np.array([len(hashes) // 16 for hashes in doc_hashes])
    packed = pa.py_buffer(b"".join(doc_hashes))
    # Dictionary codes are assigned in order of first occurrence, so a duplicate never raises the running maximum.
    codes = (
        pa.Array.from_buffers(pa.binary(16), counts.sum(), [None, packed])
        .dictionary_encode()
        .indices
    )
    is_duplicate = np.diff(np.maximum.accumulate(codes.to_numpy()), prepend=-1) == 0
    high, low = (
        pa.array(half, mask=is_duplicate)
        for half in np.frombuffer(packed, np.int64).reshape(-1, 2).T.copy()
    )
    span_indices = np.arange(counts.sum()) - np.repeat(
        np.cumsum(counts) - counts, counts
    )
    key_columns = {
        name: keys.field(name).take(np.repeat(sorted_indices, counts))
        for name in ("doc_id", "text_hash")
    }
    return key_columns | {"span_no": span_indices, "high": high, "low": low}


def _find_repeated_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return one row per document with duplicate spans, listing their indices in `repeated`.

    The first occurrence of a span is not a duplicate.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for keys, texts in (batch.columns for batch in batches):
            yield from (
                _extract_block_spans(keys[block], texts[block], rule)
                for block in iter_block_slices(texts, COMBINED_BYTES)
            )

    schema = f"doc_id {docs.select('doc_id').dtypes[0][1]}, text_hash bigint, span_no int, high bigint, low bigint"
    spans = map_batches(docs.select(document_key(), text_bytes()), hash_batches, schema)
    # Duplicates found map-side only pass through the shuffle, partitioned by document instead of by span hash.
    keyed_spans = spans.withColumn(
        "high", F.coalesce("high", F.xxhash64("doc_id", "text_hash"))
    )
    hash_window = Window.partitionBy("high", "low").orderBy(
        F.asc_nulls_last("doc_id"), "text_hash", "span_no"
    )
    duplicates = keyed_spans.withColumn("rank", F.rank().over(hash_window)).where(
        "low IS NULL OR rank > 1"
    )
    doc_key = F.struct(
        F.isnull("doc_id").alias("unnumbered"), "doc_id", "text_hash"
    ).alias(DOCUMENT_KEY)
    duplicates_by_doc = duplicates.groupBy("doc_id", "text_hash").agg(
        F.collect_set("span_no").alias("repeated")
    )
    return duplicates_by_doc.select(doc_key, "repeated")


def _iter_repeated_ranges(
    sentences: list[str], offsets: list[int], repeated: set[int], rule: SpanRule
) -> Iterator[list[int]]:
    """Yield each span in `repeated` as [start, end) in code points. `offsets` holds the sentence boundaries."""
    normalised = _normalise_sentences(sentences)
    word_offsets = list(
        accumulate((sentence.count(b" ") for sentence in normalised), initial=0)
    )
    spans = _build_spans(normalised, rule)

    def get_char_offset(word_index: int) -> int:
        if word_index == word_offsets[-1]:
            return offsets[-1]
        i = bisect_right(word_offsets, word_index) - 1
        return offsets[i + 1] - len(
            sentences[i].split(maxsplit=word_index - word_offsets[i])[-1]
        )

    for span_index, (start, end) in enumerate(spans):
        if span_index in repeated:
            yield [offsets[start], offsets[end]]
    for span_index, (start, _, _) in enumerate(
        rule.windows(b"".join(normalised)), len(spans)
    ):
        if span_index in repeated:
            yield [get_char_offset(start), get_char_offset(start + rule.window_words)]


def _remove_spans(text: str, repeated: set[int], rule: SpanRule) -> dict:
    if not repeated:
        return {"text": None, "sentences": 0, "ranges": []}
    sentences = list(rule.sentences(text))
    offsets = list(accumulate(map(len, sentences), initial=0))
    ranges = []
    for start, end in sorted(_iter_repeated_ranges(sentences, offsets, repeated, rule)):
        if ranges and start <= ranges[-1][1]:
            ranges[-1][1] = max(ranges[-1][1], end)
        else:
            ranges.append([start, end])
    retained_segments = (
        text[end:start]
        for (_, end), (start, _) in pairwise([(0, 0), *ranges, (len(text), len(text))])
    )
    affected_sentences = {
        i
        for start, end in ranges
        for i in range(bisect_right(offsets, start) - 1, bisect_left(offsets, end))
    }
    return {
        "text": "".join(retained_segments),
        "sentences": len(affected_sentences),
        "ranges": ranges,
    }


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate spans from `text`, and add `removed_sentences` and `removed_ranges`.

    The earliest occurrence in the document with the smallest id is kept. Ranges are [start, end) in code points of the
    original text. Texts that are null, empty or under `min_words` are unchanged, and a full duplicate becomes empty.
    Rows with the same id and text do not count as duplicates of each other. A sentence counts as removed if any of its
    words are removed.
    """
    register_pickle_by_value()

    @F.arrow_udf("text string, sentences bigint, ranges array<array<int>>")
    def trim(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, repeated in batches:
            for block in iter_block_slices(texts):
                pairs = zip(
                    decode_texts(texts[block]), repeated[block].to_pylist(), strict=True
                )
                yield pa.array(
                    [
                        _remove_spans(text, set(spans or ()), rule)
                        for text, spans in pairs
                    ],
                    _RESULT_TYPE,
                )

    def build_output_columns(findings: Column) -> dict[str, Column]:
        trimmed = trim(text_bytes(), findings["repeated"])
        return {
            "text": F.coalesce(trimmed["text"], "text"),
            "removed_sentences": trimmed["sentences"],
            "removed_ranges": trimmed["ranges"],
        }

    return with_findings(
        docs, _find_repeated_spans(docs, rule), build_output_columns, rare=False
    )
