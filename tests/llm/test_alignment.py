"""Test token alignment against a reference that encodes whole texts with both libraries and compares byte ranges."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from schemewatch.llm import corpus, queries, tokenizer_pair
from schemewatch.llm.alignment import count_token_pairs, with_agreement, with_alignment
from schemewatch.llm.lockstep import EncodedBlock, merge
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import get_query_plan, collect_rows

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "  ",
        "a",
        "a ",
        " a",
        "a  b   c",
        "a\n\n b\t c\r\n",
        "a \u00a0 b \u3000 \u2003c \x85 d",
    ),
    *(
        "it 's <|endoftext|> <s></s> <unk> <0x41>",
        "a ▁ b",
        "a▁",
        "\x00 \ufeff \ufffd",
        "汉字 かな 😀👍🏽 ё Привет, мир",
    ),
]


@cache
def load_tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    byte_level = Tokenizer.from_file(str(tokenizer_dir / corpus.TOKENIZER_FILE))
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(
        model_file=str(tokenizer_dir / corpus.SENTENCEPIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def encoder():
    return tokenizer_pair.PairEncoder(corpus.load_default_tokenizers())


def reference_tokens(text: str | None) -> tuple[list, list]:
    """Return `(id, byte length)` for each token from tokenizers A (byte-level) and B (SentencePiece)."""
    byte_level, sp_model = load_tokenizers()
    a = byte_level.encode(f" {text}", add_special_tokens=False)
    b = sp_model.encode(text or "")
    pieces = [sp_model.id_to_piece(token_id) for token_id in b]
    pieces = [
        (
            bytes([int(p[1:-1], 16)])
            if p.startswith("<0x")
            else p.replace("▁", " ").encode()
        )
        for p in pieces
    ]
    if b"".join(pieces) != f" {text}".encode():
        return [], []
    return list(zip(a.ids, map(len, a.tokens), strict=True)), list(
        zip(b, map(len, pieces), strict=True)
    )


def reference_links(
    a_lengths: list[int], b_lengths: list[int]
) -> list[tuple[int, int]]:
    byte_to_token = (
        [i for i, length in enumerate(side) for _ in range(length)]
        for side in (a_lengths, b_lengths)
    )
    return sorted(set(zip(*byte_to_token, strict=True)))


def reference_alignment(text: str | None) -> dict:
    encodings = reference_tokens(text)
    (a_ids, b_ids), lengths = (
        [[token[field] for token in tokens] for tokens in encodings] for field in (0, 1)
    )
    boundaries = set(accumulate(lengths[0])) & set(accumulate(lengths[1]))
    serialised = (
        "".join(
            f"{token_id}{' ' if end in boundaries else ','}"
            for token_id, end in zip(ids, accumulate(sizes), strict=True)
        )
        for ids, sizes in zip((a_ids, b_ids), lengths, strict=True)
    )
    links = reference_links(*lengths)
    id_pairs = sorted(Counter((a_ids[a], b_ids[b]) for a, b in links).items())
    return {
        **{
            "n_a": len(a_ids),
            "n_b": len(b_ids),
            "n_groups": len(boundaries),
            "n_links": len(links),
        },
        **{
            "a_ids": a_ids,
            "b_ids": b_ids,
            "links": [{"a": a, "b": b} for a, b in links],
        },
        "groups": ";".join(
            map("|".join, zip(*map(str.split, serialised), strict=True))
        ),
        "id_pairs": [
            {"a_id": a, "b_id": b, "links": count} for (a, b), count in id_pairs
        ],
    }


def reference_agreement(alignments: list[dict]) -> list[tuple[int, int]]:
    pairs_by_doc = [
        [tuple(pair.values()) for pair in row["id_pairs"]] for row in alignments
    ]
    counts = Counter((a, b) for pairs in pairs_by_doc for a, b, _ in pairs)
    max_counts = defaultdict(int)
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    return [
        (
            sum(n for a, b, n in pairs if counts[a, b] == max_counts[a]),
            sum(n * counts[a, b] for a, b, n in pairs),
        )
        for pairs in pairs_by_doc
    ]


@given(
    st.lists(
        st.lists(st.tuples(st.booleans(), st.booleans()), max_size=30), max_size=8
    ),
    st.integers(1, 6),
)
def test_lockstep_merge_links_exactly_the_overlapping_tokens(texts, lane_tokens):
    """Each byte is a pair of flags marking the end of an A token and a B token. Both are set on a text's last byte."""
    end_flags = np.array(
        [flags for text in texts for flags in text[:-1] + [(True, True)] * bool(text)]
    ).reshape(-1, 2)
    ends = [np.flatnonzero(side) + 1 for side in end_flags.T]
    text_ends = np.cumsum([0, *map(len, texts)])
    a, b = (
        EncodedBlock(side, side, np.searchsorted(side, text_ends, side="right"))
        for side in ends
    )
    links = merge(a, b, lane_tokens)
    assert list(zip(links.a, links.b, strict=True)) == reference_links(
        *(np.diff(side, prepend=0) for side in ends)
    )
    assert list(a.ends[links.a[links.closes]]) == sorted(set(a.ends) & set(b.ends))


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.text("   \n\t\x1c\x85\xa0\u1680\u2003\u3000▁'sthe.1é汉", max_size=14)
        | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(encoder, texts):
    blocks = encoder.encode([text.encode() for text in texts])
    for i, text in enumerate(texts):
        actual = [
            block.ids[block.offsets[i] : block.offsets[i + 1]].tolist()
            for block in blocks
        ]
        assert actual == [
            [token[0] for token in tokens] for tokens in reference_tokens(text)
        ]


def test_word_cache_eviction_does_not_change_encoding(encoder, monkeypatch):
    monkeypatch.setattr(tokenizer_pair, "REMEMBERED_BYTES", 100)
    for text in (generate_text(1), generate_text(2), generate_text(1)):
        assert encoder.encode([text.encode()])[1].ids.tolist() == load_tokenizers()[
            1
        ].encode(text)


@pytest.mark.parametrize("words_per_run", [1, 3, 32])
def test_word_that_fails_round_trip_does_not_affect_other_texts(
    monkeypatch, words_per_run
):
    monkeypatch.setattr(tokenizer_pair, "WORDS_PER_RUN", words_per_run)
    texts = [
        "plain first words",
        "a mark▁inside",
        "",
        "ends in spaces  ",
        " leading",
        "a",
        "line\n\n",
        generate_text(5),
        " ",
    ]
    blocks = tokenizer_pair.PairEncoder(corpus.load_default_tokenizers()).encode(
        [text.encode() for text in texts]
    )
    for i, text in enumerate(texts):
        actual = [
            block.ids[block.offsets[i] : block.offsets[i + 1]].tolist()
            for block in blocks
        ]
        assert actual == [
            [token[0] for token in tokens] for tokens in reference_tokens(text)
        ]


def test_aligns_edge_case_long_and_duplicate_documents(spark):
    long_word = "".join(random.Random(3).choices("abc汉012", k=5000))
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(4, 14_000),
        long_word,
        (None, "twice over"),
        (None, "twice over"),
    ]
    aligned_df = with_alignment(
        add_conflicting_columns(make_documents_df(spark, texts)),
        corpus.load_default_tokenizers(),
    )
    assert "Exchange" not in get_query_plan(aligned_df)
    rows = collect_by_id(aligned_df)
    assert len(rows) == len(texts)
    assert all(
        row
        == {
            "doc_id": row["doc_id"],
            "text": row["text"],
            **reference_alignment(row["text"]),
        }
        for row in rows
    )


def test_invalid_utf8_has_no_tokens(spark):
    docs_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert collect_rows(
        with_alignment(docs_df, corpus.load_default_tokenizers(), ["n_a", "groups"]),
        "n_a",
        "groups",
    ) == [(0, "")]


@pytest.mark.parametrize("broadcast_pairs", [0, 100, 10**6])
def test_agreement_is_independent_of_broadcast_limit(
    spark, no_broadcasts, broadcast_pairs
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed) for seed in range(30)),
        (99, generate_text(0)),
        (99, generate_text(0)),
    ]
    docs_df = add_conflicting_columns(make_documents_df(spark, texts)).selectExpr(
        "*", "'replaced' AS n_best"
    )
    rows = collect_by_id(
        with_agreement(
            with_alignment(docs_df, corpus.load_default_tokenizers(), ["id_pairs"]),
            broadcast_pairs,
        )
    )
    expected = reference_agreement([reference_alignment(row["text"]) for row in rows])
    assert (
        len(rows) == len(texts)
        and [(row["n_best"], row["count_sum"]) for row in rows] == expected
    )


def test_tied_pairs_are_all_marked_best(spark):
    pairs = [([(1, 5, 9), (1, 6, 1)],), ([(1, 5, 1), (1, 6, 1), (1, 7, 4)],), (None,)]
    aligned_df = spark.createDataFrame(
        pairs, "id_pairs array<struct<a_id:int,b_id:int,links:int>>"
    )
    assert collect_rows(count_token_pairs(aligned_df)) == [
        (1, 5, 2, True),
        (1, 6, 2, True),
        (1, 7, 1, False),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert with_agreement(
        with_alignment(make_documents_df(spark, []), corpus.load_default_tokenizers())
    ).isEmpty()


def test_sample_corpus_matches_reference(spark, sample_extract):
    docs = sorted(table(sample_extract, "documents"), key=lambda row: row["doc_id"])
    alignments = [reference_alignment(row["text"]) for row in docs]
    digests = [
        row["groups"] and hashlib.sha256(row["groups"].encode()).hexdigest()
        for row in alignments
    ]
    expected = [
        (
            doc["doc_id"],
            row["n_a"],
            row["n_b"],
            row["n_groups"],
            row["n_links"],
            *agreement,
            digest,
        )
        for doc, row, agreement, digest in zip(
            docs, alignments, reference_agreement(alignments), digests, strict=True
        )
    ]
    assert collect_rows(queries.token_alignments(spark, sample_extract)) == expected
