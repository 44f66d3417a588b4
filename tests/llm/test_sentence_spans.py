import re

import pytest

from schemewatch.llm import queries, sentence_spans
from schemewatch.llm.sentence_spans import SpanRule, remove_repeated_spans
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
    generate_words,
)

PASSAGE = generate_text(100, 4)
RUN_ON_TEXT = " ".join(generate_words(101, 120))
# Synthetic examples of keyword stuffing.
REPETITIVE_TEXTS = ["Oure " * 200, "As " * 20 + "oran " * 20 + "thre " * 20]
CASES = {
    "the first occurrence stays": (
        f"{generate_text(1)} {PASSAGE} {generate_text(2)}",
        None,
    ),
    "a later one goes": (
        f"{generate_text(3)}\n{PASSAGE} {generate_text(4)}",
        f"{generate_text(3)}\n{generate_text(4)}",
    ),
    "case and spacing do not matter": (
        f"{generate_text(5)} {PASSAGE.upper().replace(' ', '  ')}",
        f"{generate_text(5)} ",
    ),
    "a whole copy becomes empty": (
        f"{generate_text(1)} {PASSAGE} {generate_text(2)}",
        "",
    ),
    "two shared sentences are no span": (
        f"{generate_text(6)} {generate_text(100, 2)} {generate_text(7)}",
        None,
    ),
    "a repeat within one text": (
        f"{generate_text(8, 3)} Then. {generate_text(8, 3)}",
        f"{generate_text(8, 3)} Then. ",
    ),
    "short sentences recur by chance": (
        f"Yes. No. Maybe. {generate_text(9)} Yes. No. Maybe.",
        None,
    ),
    "a very long text": (
        f"{generate_text(10, 20_000)} {PASSAGE}",
        f"{generate_text(10, 20_000)} ",
    ),
    "a first run-on passage": (RUN_ON_TEXT, None),
    "empty": ("", None),
    "null": (None, None),
}


@pytest.fixture(scope="module")
def results(spark):
    extra_rows = [
        (50, f"so {RUN_ON_TEXT} there"),
        (60, generate_text(11)),
        (60, generate_text(11)),
        (None, generate_text(11)),
        (None, generate_text(12)),
    ]
    docs = make_documents_df(
        spark, [*(text for text, _ in CASES.values()), *extra_rows]
    )
    return collect_by_id(remove_repeated_spans(add_conflicting_columns(docs)))


@pytest.mark.parametrize("case", CASES)
def test_span_removal_returns_expected_text_and_ranges(results, case):
    row, (text, deduplicated) = results[list(CASES).index(case)], CASES[case]
    assert row["text"] == (text if deduplicated is None else deduplicated)
    assert (row["removed_sentences"] > 0) == (deduplicated is not None)
    for start, end in reversed(row["removed_ranges"]):
        text = text[:start] + text[end:]
    assert text == row["text"]


def test_detects_duplicate_span_without_punctuation(results):
    assert len(results[len(CASES)]["text"].split()) < 30


def test_duplicate_rows_get_same_result_and_null_ids_rank_last(results):
    actual = [(row["doc_id"], row["text"]) for row in results[len(CASES) + 1 :]]
    assert actual == [
        (60, generate_text(11)),
        (60, generate_text(11)),
        (None, ""),
        (None, generate_text(12)),
    ]


def test_exact_duplicate_is_emptied_regardless_of_punctuation(spark):
    texts = [
        *REPETITIVE_TEXTS,
        " ".join(generate_words(20, 16)),
        generate_text(21, 2, 20),
        f"{generate_text(22, 3, 20)} Yes. No. So. Well.",
    ]
    # Synthetic Chinese text: sentences of CJK ideographs with no whitespace.
    texts.append(
        "".join(
            "".join(map(chr, range(start, start + 40))) + "。"
            for start in range(0x4E00, 0x5058, 40)
        )
    )
    actual = [
        row["text"]
        for row in collect_by_id(
            remove_repeated_spans(make_documents_df(spark, texts * 2))
        )
    ]
    assert all(actual[: len(REPETITIVE_TEXTS)])
    assert actual[len(REPETITIVE_TEXTS) :] == texts[len(REPETITIVE_TEXTS) :] + [
        ""
    ] * len(texts)


def test_unpunctuated_text_is_split_into_bounded_segments():
    rule = SpanRule()
    for text in [*REPETITIVE_TEXTS, " ".join(generate_words(23, 5_000))]:
        segments = list(rule.sentences(text))
        assert "".join(segments) == text
        assert max(len(segment.split()) for segment in segments) <= rule.run_on_words


def test_detects_51_word_duplicate_regardless_of_sentence_boundaries(spark):
    sources = [generate_text(200 + i, 5, 24) for i in range(48)] + [
        " ".join(generate_words(300 + i, 120)) for i in range(48)
    ]
    duplicates = []
    for i, source in enumerate(sources):
        passage = (" " if i // 24 % 2 else "\n").join(source.split()[i % 24 :][:51])
        duplicates.append(
            (
                " ".join(generate_words(400 + i, 1 + i % 30)),
                passage,
                " ".join(generate_words(500 + i, 1 + i % 7)),
            )
        )
    rows = collect_by_id(
        remove_repeated_spans(
            make_documents_df(spark, [*sources, *map(" ".join, duplicates)])
        )
    )
    assert [row["text"] for row in rows[: len(sources)]] == sources
    for row, (prefix, _, suffix) in zip(rows[len(sources) :], duplicates, strict=True):
        assert row["text"].startswith(prefix) and row["text"].endswith(suffix)
        assert len(row["text"][len(prefix) : -len(suffix)].split()) <= 25
        assert row["removed_sentences"] > 0


@pytest.mark.parametrize("partitions", [1, 7])
def test_result_is_independent_of_partitioning(spark, partitions):
    unique_texts = {doc_id: generate_text(600 + doc_id) for doc_id in range(20, 0, -1)}
    texts = [
        (None, PASSAGE),
        *((doc_id, f"{text} {PASSAGE}") for doc_id, text in unique_texts.items()),
    ]
    rows = collect_by_id(
        remove_repeated_spans(
            make_documents_df(spark, texts * 3).repartition(partitions)
        )
    )
    expected = (
        {None: ""}
        | {doc_id: f"{text} " for doc_id, text in unique_texts.items()}
        | {1: f"{unique_texts[1]} {PASSAGE}"}
    )
    assert len(rows) == 3 * len(texts) and {
        (row["doc_id"], row["text"]) for row in rows
    } == set(expected.items())


def test_find_repeated_spans_returns_only_duplicates(spark):
    docs = make_documents_df(
        spark,
        [generate_text(700, 30), generate_text(701, 3), generate_text(701, 3), None],
    )
    repeated_df = sentence_spans._find_repeated_spans(docs, SpanRule()).select(
        "document.doc_id", "repeated"
    )
    assert [tuple(row) for row in repeated_df.collect()] == [(2, [0])]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).isEmpty()


def test_corpus_deduplication_matches_sequential_reference(spark, sample_extract):
    rule = SpanRule()
    seen_spans = set()
    seen_windows = set()
    expected = []
    for doc in sorted(
        table(sample_extract, "documents"), key=lambda doc: doc["doc_id"]
    ):
        sentences, duplicate_indices = list(rule.sentences(doc["text"])), set()
        assert "".join(sentences) == doc["text"]
        bounds = []
        for start in range(len(sentences)):
            for end in range(start + rule.span_sentences, len(sentences) + 1):
                if len(" ".join(sentences[start:end]).split()) >= rule.min_words:
                    bounds.append((start, end))
                    break
        trailing_bounds = (bounds[-1][0] if bounds else 0, len(sentences))
        if (
            trailing_bounds not in bounds
            and len(" ".join(sentences).split()) >= rule.min_words
        ):
            bounds.append(trailing_bounds)
        for start, end in bounds:
            span = tuple(" ".join(sentences[start:end]).lower().split())
            duplicate_indices.update(range(start, end) if span in seen_spans else ())
            seen_spans.add(span)
        removal_mask = [
            i in duplicate_indices
            for i, sentence in enumerate(sentences)
            for _ in sentence
        ]
        word_matches = list(re.finditer(r"(\S+)\s*", doc["text"]))
        normalised_words = [match[1].lower().encode() for match in word_matches]
        for start, _, _ in rule.windows(b" ".join([*normalised_words, b""])):
            window = tuple(normalised_words[start : start + rule.window_words])
            if window in seen_windows:
                char_start = word_matches[start].start()
                char_end = word_matches[start + rule.window_words - 1].end()
                removal_mask[char_start:char_end] = [True] * (char_end - char_start)
            seen_windows.add(window)
        expected.append(
            "".join(char for i, char in enumerate(doc["text"]) if not removal_mask[i])
        )
    assert [
        row["text"]
        for row in collect_by_id(
            queries.documents_without_repeats(spark, sample_extract)
        )
    ] == expected
