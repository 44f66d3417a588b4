"""Benchmark contamination detection that tolerates changed numbers, names and units.

1. Documents and items are normalized to templates, and every n-gram window is hashed. A window that is mostly slots
   (placeholders) is extended until it has enough fixed words.
2. The windows are joined on their hashes. A size-bounded Bloom filter of the items' windows removes nearly all of the
   corpus before the join.
3. Consecutive matching windows form a passage. A passage is a leak if it is long enough and its slots are consistent:
   where the item repeats a value, so does the document, and vice versa.
4. The steps above use one representative item per shared window. To attribute every leaked item, documents are then
   compared with each item for which they contain a discriminative window. Items with the same template are reported
   as one equivalence class.

Names are detected by capitalization, which is lost in uppercased or lowercased copies. Each text therefore has two
normalizations (the `reading` column), one with names as slots and one with names as plain words.

An item with too few tokens or fixed words for a window is matched in full under additional normalizations: a template
that keeps arithmetic operators and has a slot for every numeral, and a verbatim one. The Bloom filter also contains the
prefixes of these items, so one pass finds them at any length by extending each span for as long as it passes the filter.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemewatch.llm.batches import flat_map_texts
from schemewatch.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    with_findings,
    exclude_documents,
)
from schemewatch.llm.templates import (
    Template,
    build_detailed_template,
    build_coarse_template,
    build_literal_template,
)
from schemewatch.llm.tokens import RollingHasher, ngram_starts, splitmix64, tokenize
from schemewatch.operators.ranking import first_row
from schemewatch.operators.skew import lookup_join, bucket_by_hash
from schemewatch.operators.tasks import Columns, map_batches
from schemewatch.storage.scratch import checkpoint

# 32 MB. Beyond this, a larger benchmark sends more false positives to the join, which does not affect the result.
MAX_FILTER_CELLS = 2**22

_NORMALIZERS = (
    partial(build_coarse_template, names=True),
    partial(build_coarse_template, names=False),
    partial(build_detailed_template, names=True),
    partial(build_detailed_template, names=False),
    build_literal_template,
)
_NAMES_AS_SLOTS, _NAMES_AS_WORDS, _WHOLE, _, _WORD_FOR_WORD = range(len(_NORMALIZERS))
# Sentinel `reading` value for prefix rows, which are only used to build the Bloom filter.
_BEGINNING = -1
_WINDOW_KEY = ["reading", "window"]
_WINDOW_SCHEMA = "reading int, window bigint, position int, places int, back array<int>"
_log = logging.getLogger(__name__)

WindowFilter = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LeakRule:
    """Leak detection thresholds. Matching windows must cover `min_words` template tokens, or all of a shorter item.

    Items with fewer than `min_item_words` words, numerals and operators are skipped because they would match by chance.
    Items with fewer than `min_item_fixed` fixed words are only matched verbatim. `min_consistency` is the fraction of
    slots that must agree; it is below 1 because two numbers in a question may be equal by chance.
    """

    window_words: int = 8
    min_words: int = 13
    min_consistency: float = 0.8
    min_item_words: int = 5
    min_item_fixed: int = 2

    @property
    def min_fixed(self) -> int:
        return (self.window_words + 1) // 2


class _WindowBatch(NamedTuple):
    """A batch of windows with the same normalization and length."""

    reading: int
    template: Template
    starts: np.ndarray
    hashes: np.ndarray
    length: int


def _windows_to_rows(
    window_batches: Iterable[_WindowBatch],
) -> tuple[np.ndarray, Columns]:
    """Flatten the batches to one row per window, including the back references of its tokens."""
    chunks, back_ref_cache = [], {}
    for normalizer_id, template, starts, hashes, length in window_batches:
        if normalizer_id not in back_ref_cache:
            back_ref_cache[normalizer_id] = template.back_references()
        text_idx = template.text_no[starts]
        back_refs = back_ref_cache[normalizer_id][
            starts[:, None] + np.arange(length)
        ].ravel()
        text_start, text_end = np.searchsorted(
            template.text_no, [text_idx, text_idx + 1]
        )
        normalizer_ids = np.full(len(starts), normalizer_id)
        lengths = np.full(len(starts), length)
        chunks.append(
            (
                text_idx,
                normalizer_ids,
                hashes.view(np.int64),
                starts - text_start,
                text_end - text_start,
                lengths,
                back_refs,
            )
        )
    (
        text_idx,
        normalizer_ids,
        window_hashes,
        positions,
        token_counts,
        lengths,
        back_refs,
    ) = map(np.concatenate, zip(*chunks, strict=True))
    back_refs = pa.ListArray.from_arrays(
        np.concatenate(([0], np.cumsum(lengths))), back_refs
    )
    return text_idx, {
        "reading": normalizer_ids,
        "window": window_hashes,
        "position": positions,
        "places": token_counts,
        "back": back_refs,
    }


class _BenchmarkBlock:
    """A block of benchmark items, with their templates under every normalization."""

    def __init__(self, texts: list[str], rule: LeakRule) -> None:
        tokens = tokenize(texts)
        self.rule = rule
        self.templates = [normalize(tokens) for normalize in _NORMALIZERS]
        self.edges = [
            np.searchsorted(template.text_no, np.arange(len(texts) + 1))
            for template in self.templates
        ]
        token_counts = np.diff(self.edges)
        fixed_counts = np.diff(
            [
                template.fixed_before()[offsets]
                for template, offsets in zip(self.templates, self.edges, strict=True)
            ]
        )
        is_short = (token_counts[_NAMES_AS_SLOTS] < rule.window_words) | (
            fixed_counts[_NAMES_AS_SLOTS] < rule.min_fixed
        )
        self.matched_whole = (
            is_short
            & (token_counts >= rule.min_item_words)
            & (fixed_counts >= rule.min_item_fixed)
        )
        self.by_template = ~is_short | self.matched_whole[_WHOLE]
        self.searched = self.by_template | self.matched_whole[_WORD_FOR_WORD]

    def classes(self) -> np.ndarray:
        """Return each item's equivalence class, as a hash of its template and slot back references."""
        hashes = np.zeros(len(self.searched), np.uint64)
        for normalizer_id, mask in (
            (_WORD_FOR_WORD, self.searched),
            (_WHOLE, self.by_template),
        ):
            template = self.templates[normalizer_id]
            offsets = self.edges[normalizer_id]
            hasher = RollingHasher(
                template.symbols() ^ splitmix64(template.back_references())
            )
            hashes[mask] = hasher(offsets[:-1][mask], offsets[1:][mask])
        return hashes.view(np.int64)

    def windows(self) -> Iterator[_WindowBatch]:
        window_size = self.rule.window_words
        min_prefix_length = self.rule.min_item_words
        for normalizer_id, (template, offsets) in enumerate(
            zip(self.templates, self.edges, strict=True)
        ):
            if normalizer_id < _WHOLE:
                yield _WindowBatch(
                    normalizer_id,
                    template,
                    *template.windows(window_size, self.rule.min_fixed),
                    window_size,
                )
                continue
            hasher = RollingHasher(template.symbols())
            for item_idx in np.flatnonzero(self.matched_whole[normalizer_id]):
                ends = np.arange(
                    offsets[item_idx] + min_prefix_length, offsets[item_idx + 1] + 1
                )
                starts = np.full(len(ends), offsets[item_idx])
                yield _WindowBatch(
                    _BEGINNING, template, starts, hashes := hasher(starts, ends), 0
                )
                yield _WindowBatch(
                    normalizer_id,
                    template,
                    starts[-1:],
                    ~hashes[-1:],
                    ends[-1] - starts[-1],
                )


def _extract_candidate_windows(
    texts: list[str],
    normalizer_ids: Iterable[int],
    rule: LeakRule,
    might_contain: WindowFilter,
) -> Iterator[_WindowBatch]:
    """Yield document windows that pass the Bloom filter. A full item is keyed by the bitwise complement of its hash."""
    tokens = tokenize(texts)
    for normalizer_id in normalizer_ids:
        template = _NORMALIZERS[normalizer_id](tokens)
        if normalizer_id < _WHOLE:
            starts, hashes = template.windows(rule.window_words, rule.min_fixed)
            is_candidate = might_contain(hashes)
            yield _WindowBatch(
                normalizer_id,
                template,
                starts[is_candidate],
                hashes[is_candidate],
                rule.window_words,
            )
            continue
        hasher = RollingHasher(template.symbols())
        text_idx = np.append(template.text_no, -1)
        length = rule.min_item_words
        starts = ngram_starts(template.text_no, length)
        while len(starts):
            is_prefix = might_contain(hashes := hasher(starts, starts + length))
            starts = starts[is_prefix]
            item_hashes = ~hashes[is_prefix]
            is_full_item = might_contain(item_hashes)
            yield _WindowBatch(
                normalizer_id,
                template,
                starts[is_full_item],
                item_hashes[is_full_item],
                length,
            )
            starts = starts[text_idx[starts + length] == text_idx[starts]]
            length = length + 1


def _classify_items(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Return the items with their `searched` flag and the `first_item_id` of their equivalence class."""

    def classify_block(texts: list[str]) -> tuple[np.ndarray, Columns]:
        block = _BenchmarkBlock(texts, rule)
        return np.arange(len(texts)), {
            "text": texts,
            "class": block.classes(),
            "searched": block.searched,
        }

    schema = "text string, class bigint, searched boolean"
    items = checkpoint(
        flat_map_texts(benchmark, F.col("item_id"), classify_block, schema)
    )
    canonical_ids = (
        items.where("searched")
        .groupBy("class")
        .agg(F.min("item_id").alias("first_item_id"))
    )
    return items.join(canonical_ids, "class", "left")


def get_item_classes(benchmark: DataFrame, rule: LeakRule = LeakRule()) -> DataFrame:
    """Return each item's `searched` flag and, if set, the `first_item_id` under which `with_leaks` reports it."""
    return _classify_items(benchmark, rule).select(
        "item_id", "first_item_id", "searched"
    )


def _build_window_index(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Return the distinct windows of each equivalence class of items."""
    items = _classify_items(benchmark, rule)
    if num_too_short := items.where("NOT searched").count():
        _log.warning(
            "%d benchmark items are too short to be searched for; item_classes lists them",
            num_too_short,
        )
    canonical_id = F.col("first_item_id").alias("item_id")
    windows = flat_map_texts(
        items,
        canonical_id,
        lambda texts: _windows_to_rows(_BenchmarkBlock(texts, rule).windows()),
        _WINDOW_SCHEMA,
    )
    return checkpoint(
        windows.withColumnsRenamed(
            {"position": "item_position", "back": "item_back"}
        ).distinct()
    )


def _build_bloom_filter(windows: DataFrame) -> WindowFilter:
    num_cells = min(2 ** (4 * windows.count()).bit_length(), MAX_FILTER_CELLS)

    def compute_masks(hashes: np.ndarray) -> Columns:
        bits = 1 << (hashes & 63) | 1 << (hashes >> 6 & 63) | 1 << (hashes >> 12 & 63)
        return {"cell": hashes >> 18 & num_cells - 1, "bits": bits}

    def compute_batch_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (compute_masks(batch["window"].to_numpy()) for batch in batches)

    window_masks = map_batches(
        windows.select("window"), compute_batch_masks, "cell bigint, bits bigint"
    )
    cell_masks = (
        window_masks.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    bitset = np.zeros(num_cells, np.int64)
    bitset[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    broadcast_bitset = windows.sparkSession.sparkContext.broadcast(bitset)

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        cell, bits = compute_masks(hashes.view(np.int64)).values()
        return broadcast_bitset.value[cell] & bits == bits

    return might_contain


def _select_best_matches(matches: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the best match per position and `keys`. `agreement` flags slots whose back reference matches the item's."""

    def slot_agrees(back_ref: Column, offset: Column) -> Column:
        ref_within_item = F.when(
            back_ref <= F.col("item_position") + offset, back_ref
        ).otherwise(0)
        return F.when(back_ref >= 0, ref_within_item == F.get("item_back", offset))

    scored_matches = matches.withColumn(
        "agreement", F.transform("back", slot_agrees)
    ).drop("window", "back", "item_back")
    scored_matches = scored_matches.withColumn(
        "conflicts", F.size(F.filter("agreement", lambda agrees: ~agrees))
    )
    return first_row(
        scored_matches,
        [*keys, "position"],
        ["conflicts", "places", "item_id", "item_position"],
    )


def _find_leaked_passages(
    matches: DataFrame, rule: LeakRule, apart: Sequence[str] = ()
) -> DataFrame:
    """Group matches into passages and return those that qualify as leaks. `apart` lists extra grouping columns.

    A passage may skip up to one window of edited words, except when names are treated as plain words, where skipping a
    changed name would bypass its slot consistency check.
    """
    keys = [DOCUMENT_KEY, "reading", *apart]
    length = F.size("agreement")
    window_spec = Window.partitionBy(*keys).orderBy("position")
    step = F.when(
        F.col("reading") < _WHOLE,
        F.col("position") - F.lag("position").over(window_spec),
    )
    starts_passage = step.isNull() | (
        step > F.when(F.col("reading") == _NAMES_AS_SLOTS, 2 * length).otherwise(length)
    )
    windows = _select_best_matches(matches, keys)
    windows = windows.withColumns(
        {"breaks": starts_passage, "new": F.least(step, F.lit(length))}
    )
    windows = windows.withColumn("passage", F.count_if("breaks").over(window_spec))
    new_slots = F.array_compact(F.slice("agreement", -F.col("new"), "new"))
    passages = windows.groupBy(*keys, "passage").agg(
        F.sum("new").alias("words"),
        F.min("places").alias("item_words"),
        F.min("position").alias("start"),
        F.max(F.col("position") + length).alias("end"),
        F.sum(F.size(new_slots)).alias("slots"),
        F.sum(F.size(F.array_remove(new_slots, False))).alias("agreeing"),
        F.collect_set("item_id").alias("item_ids"),
    )
    is_long_enough = F.col("words") >= F.least("item_words", F.lit(rule.min_words))
    is_consistent = F.col("agreeing") >= rule.min_consistency * F.col("slots")
    return passages.where(is_long_enough & is_consistent)


def _build_candidates_and_index(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> tuple[DataFrame, DataFrame]:
    """Return the document windows that pass the Bloom filter, and the index of benchmark windows."""
    item_windows = _build_window_index(benchmark, rule)
    index = item_windows.where(F.col("reading") != _BEGINNING)
    might_contain = _build_bloom_filter(item_windows)
    normalizer_ids = {_NAMES_AS_SLOTS, *index.agg(F.collect_set("reading")).first()[0]}

    def extract_candidates(texts: list[str]) -> tuple[np.ndarray, Columns]:
        return _windows_to_rows(
            _extract_candidate_windows(texts, normalizer_ids, rule, might_contain)
        )

    return (
        checkpoint(
            flat_map_texts(
                docs,
                document_key().alias(DOCUMENT_KEY),
                extract_candidates,
                _WINDOW_SCHEMA,
            ).drop("places")
        ),
        index,
    )


def _match_windows(candidates: DataFrame, index: DataFrame) -> DataFrame:
    return lookup_join(candidates, index, _WINDOW_KEY, bucket_by_hash(DOCUMENT_KEY))


def _find_leaks(candidates: DataFrame, index: DataFrame, rule: LeakRule) -> DataFrame:
    """Return one row per contaminated document.

    Windows shared by multiple items are deduplicated to avoid join fan-out. Each is attributed to the shortest item,
    which needs the fewest words to count as leaked.
    """
    deduplicated_index = first_row(
        index,
        ["reading", "window", "item_back"],
        ["places", "item_id", "item_position"],
    )
    passages = _find_leaked_passages(
        _match_windows(candidates, deduplicated_index), rule
    )
    return passages.groupBy(DOCUMENT_KEY).agg(
        _collect_item_ids().alias("item_ids"), F.max("words").alias("words")
    )


def _collect_item_ids() -> Column:
    return F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids"))))


def _match_windows_by_item(candidates: DataFrame, index: DataFrame) -> DataFrame:
    """Return all matches for each (document, item) pair that shares a discriminative window.

    A window is discriminative if it is unique to the item or among the item's rarest. Common windows, such as a
    preamble shared by all items, are only joined to pairs that are already candidates, which avoids join fan-out.
    """
    index_with_counts = index.join(
        index.groupBy(_WINDOW_KEY).agg(F.count_distinct("item_id").alias("items")),
        _WINDOW_KEY,
    )
    is_discriminative = F.col("items") == F.min("items").over(
        Window.partitionBy("item_id", "reading")
    )
    flagged_index = checkpoint(
        index_with_counts.withColumn("tells", is_discriminative).drop("items")
    )
    discriminative_matches = checkpoint(
        _match_windows(candidates, flagged_index.where("tells"))
    )
    candidate_pairs = discriminative_matches.select(DOCUMENT_KEY, "item_id").distinct()
    common_windows = lookup_join(
        candidate_pairs,
        flagged_index.where("NOT tells"),
        ["item_id"],
        bucket_by_hash(DOCUMENT_KEY),
    )
    return discriminative_matches.unionByName(
        common_windows.join(candidates, [DOCUMENT_KEY, *_WINDOW_KEY])
    )


def _find_attributed_leaks(
    candidates: DataFrame, index: DataFrame, rule: LeakRule
) -> DataFrame:
    """Like `_find_leaks`, but list every item leaked in full or in a passage not contained in another item's."""
    matches = _match_windows_by_item(candidates, index.where("item_id IS NOT NULL"))
    span = F.struct("end", (-F.col("start")).alias("earliness"))
    widest_span = F.max(span).over(
        Window.partitionBy(DOCUMENT_KEY, "reading").orderBy("start")
    )
    passages = _find_leaked_passages(
        matches, rule, apart=["item_id", "places"]
    ).withColumn("widest", widest_span)
    attributable_passages = passages.where(
        (F.col("widest") == span) | (F.col("words") >= F.col("item_words"))
    )
    attributions = attributable_passages.groupBy(DOCUMENT_KEY).agg(
        _collect_item_ids().alias("named")
    )
    leaks = _find_leaks(candidates, index, rule).join(
        attributions, DOCUMENT_KEY, "left"
    )
    return leaks.select(
        DOCUMENT_KEY, F.coalesce("named", "item_ids").alias("item_ids"), "words"
    )


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add `contaminated`, the matched `item_ids` from `benchmark` (item_id, text), and `leaked_words` (longest leak).

    Null and empty texts match nothing, and an empty benchmark flags no documents. Every item that qualifies as a leak
    on its own is listed. Items with the same template are reported under their smallest id; see `get_item_classes`.
    If no single item qualifies, the leak combines several items or is common to many, and the shortest item for each
    fragment is listed. An item with a null id still flags the document but is not listed.
    """

    def build_leak_columns(leak: Column) -> dict[str, Column]:
        return {
            "contaminated": leak.isNotNull(),
            "item_ids": F.coalesce(leak["item_ids"], F.array()),
            "leaked_words": F.coalesce(leak["words"], F.lit(0)),
        }

    return with_findings(
        docs,
        _find_attributed_leaks(
            *_build_candidates_and_index(docs, benchmark, rule), rule
        ),
        build_leak_columns,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows that `with_leaks` would flag as contaminated, and return the rest unchanged."""
    return exclude_documents(
        docs, _find_leaks(*_build_candidates_and_index(docs, benchmark, rule), rule)
    )
