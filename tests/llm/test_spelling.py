"""Test spelling variants against a brute-force enumeration of single edits. The words are synthetic test data."""

import random
import re
from collections import Counter

import pytest

from schemewatch.llm.spelling import spelling_variants, word_occurrences
from schemewatch.llm.trie_nodes import ROOT, trie_paths
from schemewatch.operators.frames import constant_frame
from tests.llm.support import make_documents_df, table, add_conflicting_columns
from tests.support import sort_rows, collect_rows


def generate_single_edits(word: str, alphabet: set[str]) -> set[str]:
    splits = [
        (word[:i], word[i + n_removed :])
        for i in range(len(word) + 1)
        for n_removed in (0, 1)
    ]
    return {
        prefix + letter + suffix
        for prefix, suffix in splits
        for letter in ("", *alphabet)
    } - {word}


def reference_variants(
    counts: Counter, min_length: int = 6, min_count: int = 5
) -> list[tuple]:
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    alphabet = set("".join(counts))
    neighbours = {
        word: generate_single_edits(word, alphabet) & counts.keys() for word in counts
    }
    top_neighbours = {
        word: min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        for word, candidates in neighbours.items()
        if candidates
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbours.items()
        if counts[form] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return sort_rows(
        (
            w,
            preferred_forms.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(preferred_forms.get(w)),
        )
        for w, n in counts.items()
    )


def extract_words(text: str | None) -> list[str]:
    return re.findall(
        "[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def make_occurrences_df(spark, counts: dict):
    counts_df = constant_frame(spark, list(counts.items()), "word string, times int")
    return counts_df.selectExpr("explode(array_repeat(word, times)) AS word")


@pytest.mark.parametrize("words_per_block", [3, 1000])
def test_trie_nodes_map_one_to_one_to_prefixes(
    spark, without_adaptive_execution, words_per_block
):
    rng = random.Random(1)
    words = sorted(
        {"".join(rng.choices("ab😀", k=rng.randint(1, 7))) for _ in range(300)},
        key=hash,
    )
    paths = collect_rows(
        trie_paths(
            constant_frame(spark, list(enumerate(words)), "word_id int, word string"),
            words_per_block,
        )
    )
    assert len(paths) == sum(len(word) + 1 for word in words)
    prefix_nodes = {(words[word_id][:depth], node) for word_id, depth, node in paths}
    assert (
        len(prefix_nodes)
        == len(dict(prefix_nodes))
        == len({node for _, node in prefix_nodes})
        and ("", ROOT) in prefix_nodes
    )


def test_dense_vocabulary_variants_match_brute_force(spark, no_broadcasts):
    rng = random.Random(2)
    counts = {
        "".join(rng.choices("aäb😀", k=rng.randint(1, 6))): rng.choice(
            [1, 1, 5, 25, 125]
        )
        for _ in range(900)
    }
    expected = reference_variants(Counter(counts), 1, 1)
    assert any(form not in (None, root) for _, form, root, *_ in expected)
    assert (
        collect_rows(spelling_variants(make_occurrences_df(spark, counts), 1, 1))
        == expected
    )


def test_handles_ties_thresholds_chains_and_long_words(spark):
    long_word = "ab" * 10_000
    counts = {
        "letter": 125,
        "better": 125,
        "lettter": 5,
        "setter": 25,
        "settler": 5,
        "settlers": 6,
        "fetter": 4,
    }
    counts |= {"short": 999, long_word: 25, long_word[:-1]: 5, None: 9, "": 9}
    assert collect_rows(
        spelling_variants(add_conflicting_columns(make_occurrences_df(spark, counts)))
    ) == [
        (long_word[:-1], long_word, long_word, 5, 1, 25),
        (long_word, None, long_word, 25, 1, None),
        ("better", None, "better", 125, 2, None),
        ("letter", None, "letter", 125, 3, None),
        ("lettter", "letter", "letter", 5, 1, 125),
        ("setter", "better", "better", 25, 3, 125),
        ("settler", "setter", "better", 5, 2, 25),
        ("settlers", None, "settlers", 6, 1, None),
    ]


def test_word_occurrences_handles_edge_cases(spark):
    docs = add_conflicting_columns(
        make_documents_df(
            spark, [None, "", (7, "Été, ÉTÉ9x"), (None, "Ab"), (None, "Ab")]
        )
    )
    assert collect_rows(word_occurrences(docs)) == [
        (None, "ab"),
        (None, "ab"),
        (7, "x"),
        (7, "ÉtÉ"),
        (7, "Été"),
    ]


def test_empty_input_returns_no_rows_and_invalid_dominance_raises(spark):
    assert spelling_variants(word_occurrences(make_documents_df(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="dominance"):
        spelling_variants(make_occurrences_df(spark, {}), dominance=1)


def test_corpus_variants_match_brute_force(spark, sample_extract):
    counts = Counter(
        word
        for row in table(sample_extract, "documents")
        for word in extract_words(row["text"])
    )
    docs = spark.read.parquet(f"{sample_extract}/documents.parquet")
    assert collect_rows(
        spelling_variants(word_occurrences(docs))
    ) == reference_variants(counts)
