"""All addresses, cards, accounts and numbers in this module are synthetic or published test values."""

import hashlib
import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from schemewatch.llm import queries
from schemewatch.llm.feistel import Feistel
from schemewatch.llm.pseudonyms import pseudonymise, depseudonymise
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import get_query_plan

KEY = "made up for the test"
VALID = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "GB82WEST12345698765432": "iban",
    "078-05-1120": "ssn",
    "899-99-9999": "ssn",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.33": "ip_address",
    "Ann.Lée42@mail.example.com": "email",
    "ANN.LÉE42@MAIL.EXAMPLE.COM": "email",
    "2000-02-29": "date",
    "1999-12-31T23:59": "date",
    "29/02/2000": "date",
    "29 February 2000": "date",
    "February 29, 2000": "date",
    "01.01.1800": "date",
    "12/25/1990": "date",
    "25 Dec 1990": "date",
    "1990-12-25": "date",
    "иван.петров@почта.рф": "email",
    "ES91 2100 0418 4502 0005 1332": "iban",
    "BE68 5390 0754 7034": "iban",
}
INVALID = [
    "4111111111111112",
    "GB83WEST12345698765432",
    "666-12-3456",
    "123-00-4567",
    "256.1.1.1",
    "1.2.3.4.5",
]
INVALID += [
    "2001-02-29",
    "31 April 2020",
    "12345",
    "x4111111111111111",
    "ann@localhost",
    "",
    "🙂",
    "անի@օրինակ.am",
]


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(number)[::-1])
        )
        % 10
        == 0
    )


def shape(text):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


@pytest.fixture(scope="module")
def replaced(spark):
    values = [*VALID, *INVALID]
    rows = collect_by_id(
        pseudonymise(
            make_documents_df(spark, [f"🙂 see {value}, ok" for value in values]), KEY
        )
    )
    return {
        value: (row["text"][6:-4], row["pseudonym_kinds"])
        for value, row in zip(values, rows, strict=True)
    }


@pytest.mark.parametrize("value", VALID)
def test_valid_identifier_gets_format_preserving_pseudonym(replaced, value):
    pseudonym, kinds = replaced[value]
    assert pseudonym != value and kinds == [VALID[value]]
    assert shape(pseudonym) == shape(value) or "February" in value


@pytest.mark.parametrize("value", INVALID)
def test_invalid_identifier_is_unchanged(replaced, value):
    assert replaced[value] == (value, [])


def test_pseudonyms_are_valid(replaced):
    pseudonyms = {value: pseudonym for value, (pseudonym, _) in replaced.items()}
    assert all(
        passes_luhn(pseudonyms[value])
        for value, kind in VALID.items()
        if kind == "card"
    )
    iban = pseudonyms["GB82WEST12345698765432"]
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert all(int(octet) < 256 for octet in pseudonyms["192.0.2.33"].split("."))


def test_pseudonyms_are_consistent_across_formats(replaced):
    pseudonyms = {value: pseudonym for value, (pseudonym, _) in replaced.items()}
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert (
        pseudonyms["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
        == pseudonyms["GB82WEST12345698765432"]
    )
    assert extract_digits(pseudonyms["+1 (202) 555-0143"]) == "1" + extract_digits(
        pseudonyms["202.555.0143"]
    )
    assert (
        pseudonyms["Ann.Lée42@mail.example.com"].upper()
        == pseudonyms["ANN.LÉE42@MAIL.EXAMPLE.COM"]
    )
    date_formats = {
        "29/02/2000": "%d/%m/%Y",
        "29 February 2000": "%d %B %Y",
        "February 29, 2000": "%B %d, %Y",
    }
    parsed_dates = {
        datetime.strptime(pseudonyms[value], date_format).date()
        for value, date_format in date_formats.items()
    }
    assert parsed_dates == {date.fromisoformat(pseudonyms["2000-02-29"])}
    pseudonym_date = datetime.fromisoformat(pseudonyms["1990-12-25"])
    assert (
        pseudonym_date.strftime("%m/%d/%Y,%d %b %Y")
        == f"{pseudonyms['12/25/1990']},{pseudonyms['25 Dec 1990']}"
    )


def test_pseudonyms_are_independent_of_surrounding_text(spark, replaced):
    card = "4111 1111 1111 1111"
    rng = random.Random(4)
    texts = [
        ["paid in 2024 ", card],
        ["ES91 2100 0418 4502 0005 1332", " 50 EUR"],
        ["BE68 5390 0754 7034", " BANK"],
        [
            "信用卡",
            "4111111111111111",
            "号请联系",
            "Ann.Lée42@mail.example.com",
            "谢谢",
        ],
        ["+44 20 7946 0958", " 24 hours"],
        [card, " ", card, " ", card],
    ]
    separators = [" ", "; ", " 7 ", " 12345 ", " EUR ", "号", "\n", " 2001-02-29 "]
    texts += [
        [
            part
            for _ in range(4)
            for part in (rng.choice(list(VALID)), rng.choice(separators))
        ]
        for _ in range(100)
    ]
    rows = collect_by_id(
        pseudonymise(make_documents_df(spark, list(map("".join, texts))), KEY)
    )
    expected = [
        "".join(replaced[part][0] if part in VALID else part for part in parts)
        for parts in texts
    ]
    assert [row["text"] for row in rows] == expected


def test_feistel_network_matches_reference(replaced):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    digits = [int(digit) for digit in "2025550143"]
    for round_index in range(10):
        seed = sha256(
            sha256(f"phone:{KEY}")
            + f"{{{round_index}, {[10] * 10}, {digits[1 - round_index % 2 :: 2]}}}"
        )
        for i in range(round_index % 2, 10, 2):
            digits[i] = (digits[i] + int(sha256(f"{seed}{i}")[:15], 16)) % 10
    assert extract_digits(replaced["202.555.0143"][0]) == "".join(map(str, digits))


def test_feistel_network_is_keyed_permutation(spark):
    digits_col = F.expr("array(id % 3, id div 3 % 10, id div 30)")
    radices_col = F.lit([3, 10, 7])
    permuted_col = Feistel(KEY).permute(digits_col, radices_col, "test")
    restored_col = Feistel(KEY, inverse=True).permute(permuted_col, radices_col, "test")
    rekeyed_col = Feistel("x").permute(digits_col, radices_col, "test")
    original, permuted, restored, rekeyed = zip(
        *spark.range(210)
        .select(digits_col, permuted_col, restored_col, rekeyed_col)
        .collect(),
        strict=True,
    )
    assert sorted(permuted) == sorted(original) and restored == original
    assert sum(a == b for a, b in zip(permuted, original, strict=True)) < 8
    assert sum(a == b for a, b in zip(permuted, rekeyed, strict=True)) < 8


def test_edge_cases_round_trip(spark):
    all_identifiers = "; ".join([*VALID, *INVALID])
    texts = [
        None,
        "",
        all_identifiers,
        f"{generate_text(1, 20_000)} {'a' * 100_000} {'1' * 100_000} "
        + "10.0.0.1 " * 500,
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, [*texts, (2, all_identifiers), (None, "078-05-1120")])
    )
    pseudonymised = collect_by_id(pseudonymise(docs, KEY))
    assert [row["n_pseudonyms"] for row in pseudonymised] == [
        0,
        0,
        len(VALID),
        len(VALID),
        500,
        1,
    ]
    assert pseudonymised[0]["text"] is None and pseudonymised[2] == pseudonymised[3]
    restored = collect_by_id(
        depseudonymise(
            make_documents_df(
                spark, [(row["doc_id"], row["text"]) for row in pseudonymised]
            ),
            KEY,
        )
    )
    assert [row["text"] for row in restored] == [
        row["text"] for row in collect_by_id(docs)
    ]


def test_empty_input_returns_no_rows(spark):
    assert pseudonymise(make_documents_df(spark, []), KEY).isEmpty()


def test_corpus_pseudonymisation_replaces_only_pii(spark, sample_extract):
    pii_pattern = re.compile(
        r"\b(?:\d{16}|[\w.]+@[\w.]+\w|\d+\.\d+\.\d+\.\d+)\b|\(\d{3}\) \d{3}-\d{4}"
    )
    result_df = queries.pseudonymised_documents(spark, sample_extract)
    assert not re.search("Python|Exchange", get_query_plan(result_df, "simple"))
    for doc, row in zip(
        table(sample_extract, "documents"), collect_by_id(result_df), strict=True
    ):
        assert pii_pattern.split(doc["text"]) == pii_pattern.split(row["text"])
        for value in pii_pattern.findall(doc["text"]):
            assert (value in row["text"]) == (
                value.isdigit() and not passes_luhn(value)
            )
