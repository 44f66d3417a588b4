import hashlib
import os
import random
import struct
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from schemewatch.llm import bpe, queries
from schemewatch.llm.corpus import TOKENIZER_FILE, load_default_vocabulary
from schemewatch.llm.prefix_trie import TrieEncoder
from schemewatch.llm.vocabulary import Vocabulary
from schemewatch.operators.frames import constant_frame
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import get_query_plan, collect_rows


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return TrieEncoder(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def encode_and_pack(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("abehnrsté中", min_size=1, max_size=24), max_size=30))
def test_trie_encoder_matches_reference_tokenizer(encoder, library, words):
    assert dict(encoder.encode(map(str.encode, words))) == {
        word.encode(): encode_and_pack(library, word) for word in words
    }


def test_equal_rank_merges_apply_left_to_right(encoder, library):
    words = [character * count for character, count in product("a0-.=*", range(1, 70))]
    assert dict(encoder.encode(map(str.encode, words))) == {
        word.encode(): encode_and_pack(library, word) for word in words
    }


def test_shared_prefix_is_encoded_once(vocabulary):
    class CountingEncoder(TrieEncoder):
        steps = 0

        def _advance(self, last_tokens, suffix):
            self.steps += len(suffix)
            super()._advance(last_tokens, suffix)

    encoder = CountingEncoder(vocabulary)
    assert (
        len(
            list(
                encoder.encode(
                    [b"nation", b"national", b"nationals", b"native", b"nation"]
                )
            )
        )
        == 4
    )
    assert encoder.steps == len("nationals") + len("ve")


def test_edge_case_texts_match_reference_tokenizer_and_round_trip(
    spark, vocabulary, library
):
    rng = random.Random(0)
    random_chars = [
        chr(code_point) for code_point in rng.sample(range(0xE000, 0x40000), 3000)
    ]
    texts = [
        None,
        "",
        " ",
        "a  b \n\n c\t d  ",
        "it's we'LL ''s",
        "x<|endoftext|> <|endoftext|><|endof",
        "\0\x1c",
    ]
    texts += [
        "naïve 中文 🙂 ٣٤",
        "'s a".join(random_chars),
        "ab" * 100_000,
        generate_text(1, 20_000),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [*texts, (None, "no id"), (3, texts[3])])
    )
    rows = collect_by_id(bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary))
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert (
            row["token_ids"]
            == library.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded_text"] == (row["text"] or "")


@pytest.mark.parametrize("is_packed", [False, True])
def test_round_trip_matches_encode_then_decode(spark, vocabulary, is_packed):
    docs_df = add_conflicting_columns(
        make_documents_df(
            spark, [None, "", "naïve 中文<|endoftext|>", generate_text(1)]
        )
    )
    expected_df = bpe.decode(bpe.encode(docs_df, vocabulary, is_packed), vocabulary)
    assert collect_by_id(
        bpe.round_trip(docs_df, vocabulary, is_packed)
    ) == collect_by_id(expected_df)


def test_special_tokens_can_be_encoded_as_plain_text(spark, vocabulary):
    [row] = collect_by_id(
        bpe.encode(
            make_documents_df(spark, ["<|endoftext|>"]),
            vocabulary,
            match_specials=False,
        )
    )
    assert (
        len(row["token_ids"]) > 1
        and vocabulary.specials["<|endoftext|>"] not in row["token_ids"]
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, vocabulary, library):
    rng = random.Random(1)
    id_lists = [rng.choices([*range(256), 50256, 60000, 1234], k=30) for _ in range(50)]
    df = constant_frame(
        spark,
        [*enumerate([*id_lists, None, [None, -1, 64]])],
        "doc_id int, token_ids array<int>",
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [
        row["decoded_text"] for row in collect_by_id(bpe.decode(df, vocabulary))
    ] == [*expected, "", "a"]


def test_empty_corpus_returns_no_rows(spark, vocabulary):
    assert bpe.decode(
        bpe.encode(make_documents_df(spark, []), vocabulary, packed=True), vocabulary
    ).isEmpty()


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_sample_corpus_digests_match_reference_tokenizer(
    spark, sample_extract, library
):
    def build_expected_row(doc):
        packed_ids = encode_and_pack(library, doc["text"])
        return (
            doc["doc_id"],
            len(packed_ids) // 4,
            *(
                hashlib.sha256(data).hexdigest()
                for data in (packed_ids, doc["text"].encode())
            ),
        )

    result_df = queries.token_digests(spark, sample_extract)
    assert collect_rows(result_df) == sorted(
        map(build_expected_row, table(sample_extract, "documents"))
    )
    assert "Exchange" not in get_query_plan(result_df)
