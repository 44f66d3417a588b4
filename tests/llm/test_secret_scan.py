"""Every key, token and password in this module is made up for the test."""

import hashlib
import math
import random
import re
import string
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from schemewatch.llm import queries
from schemewatch.llm.randomness import ENCODINGS, score_randomness
from schemewatch.llm.secret_scan import (
    FALSE_DISCOVERY_RATE,
    fit_cutoffs,
    redact_secrets,
    with_secrets,
)
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
    generate_words,
)
from tests.support import get_query_plan, collect_rows

RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
NON_SECRET_TOKENS = [
    "internationalisation",
    "DONAUDAMPFSCHIFFAHRTSGESELLSCHAFT",
    "AbstractSingletonProxyFactoryBean",
    "src/main/resources/config/version2",
    "quarterly-report-2024-final-draft",
    "MAX_CONNECTIONS_PER_HOST_LIMIT",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1",
]


def key(seed, length=32, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def find_rule_spans(text, values_only=False):
    spans = [
        (kind, *match.span(group if values_only else 0))
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def normal_tail(z):
    return math.erfc(z / math.sqrt(2)) / 2


def chi_squared_tail(statistic, dof):
    variance = 2 / (9 * dof)
    return normal_tail(
        (math.cbrt(statistic / dof) - 1 + variance) / math.sqrt(variance)
    )


def pearson_chi_squared(sample, population):
    expected = {
        category: len(sample) * count / len(population)
        for category, count in Counter(population).items()
    }
    return sum(
        (sample.count(category) - count) ** 2 / count
        for category, count in expected.items()
    )


def reference_randomness(token):
    """Return a token's encoding and combined p-value, using the textbook formula for each statistical test."""
    token, n = token.translate(str.maketrans("-_", "+/")), len(token)
    name, _, alphabet = next(
        encoding for encoding in ENCODINGS if re.fullmatch(encoding.pattern, token)
    )
    token_classes, alphabet_classes = (
        [(char.isdigit(), char.isupper()) for char in text]
        for text in (token, alphabet)
    )
    chi2_between = pearson_chi_squared(token_classes, alphabet_classes)
    n_classes = len(set(alphabet_classes))
    chi2_within = pearson_chi_squared(token, alphabet) - chi2_between
    p_values = [
        chi_squared_tail(chi2_between, n_classes - 1),
        chi_squared_tail(chi2_within, len(alphabet) - n_classes),
    ]
    sum_squares, sum_cubes = (
        sum(count**power for count in Counter(token_classes).values())
        for power in (2, 3)
    )
    if variance := (
        sum_squares * (sum_squares + n * (n + 1)) - 2 * n * sum_cubes - n**3
    ) / (n * n * (n - 1)):
        p_values.append(
            2
            * normal_tail(
                abs(len(list(groupby(token_classes))) - (n + 1 - sum_squares / n))
                / math.sqrt(variance)
            )
        )
    char_codes = np.array([alphabet.index(char) for char in token], float)
    if (char_codes := char_codes - char_codes.mean()).any():
        correlation = char_codes @ np.roll(char_codes, 1) / (char_codes @ char_codes)
        p_values.append(
            2 * normal_tail(abs(correlation + 1 / (n - 1)) * math.sqrt(n + 1))
        )
    neg_log_p = -math.log(max(math.prod(p_values), 1e-300))
    return name, math.exp(-neg_log_p) * sum(
        neg_log_p**power / math.factorial(power) for power in range(4)
    )


def reference_spans(texts):
    """Return each text's spans: rule matches plus candidates whose randomness Benjamini-Hochberg does not reject."""
    strata = defaultdict(list)
    spans = list(map(find_rule_spans, texts))
    for text_index, text in enumerate(texts):
        for match in re.finditer("([A-Za-z0-9+/_-]{16,})={0,2}", text or ""):
            if len(match[1]) >= 20 or all(
                re.search(char_class, match[1])
                for char_class in ("[0-9]", "[A-Z]", "[a-z]")
            ):
                name, p = reference_randomness(match[1])
                rounded_p = 2 ** (math.ceil(4 * math.log2(p)) / 4)
                strata[name, len(match[1]).bit_length() - 5].append(
                    (rounded_p, text_index, match.span())
                )
    for (_, length_bucket), candidates in strata.items():
        candidates.sort()
        alpha_per_rank = FALSE_DISCOVERY_RATE / 4**length_bucket / len(candidates)
        n_rejected = max(
            (
                rank
                for rank, (p, _, _) in enumerate(candidates, 1)
                if p <= rank * alpha_per_rank
            ),
            default=0,
        )
        for _, text_index, span in candidates[n_rejected:]:
            if span not in [
                rule_span[1:]
                for rule_span in find_rule_spans(texts[text_index], values_only=True)
            ]:
                spans[text_index].append(("random", *span))
    return [sorted(text_spans, key=lambda span: span[1]) for text_spans in spans]


def compute_p_values(spark, tokens):
    return [
        row["p"]
        for row in collect_by_id(
            make_documents_df(spark, tokens).withColumn(
                "p", score_randomness(F.col("text"))
            )
        )
    ]


def test_random_tokens_get_roughly_uniform_p_values(spark):
    tokens_per_encoding = 200
    tokens = [
        key(seed, 40 + seed % 30, encoding.alphabet)
        for encoding in ENCODINGS
        for seed in range(tokens_per_encoding)
    ]
    rows = compute_p_values(spark, tokens)
    assert (
        np.mean(
            [
                row["encoding"] == ENCODINGS[i // tokens_per_encoding].name
                for i, row in enumerate(rows)
            ]
        )
        > 0.95
    )
    p = np.array([row["p_value"] for row in rows])
    assert np.mean(p < 0.01) < 0.025 and 0.4 < np.mean(p < 0.5) < 0.6


def test_p_values_match_reference(spark):
    keys = [
        key(seed, 16 + seed, encoding.alphabet)
        for encoding in ENCODINGS
        for seed in range(0, 60, 4)
    ]
    tokens = [*NON_SECRET_TOKENS, "a" * 30, *keys]
    for actual, (name, p) in zip(
        compute_p_values(spark, tokens), map(reference_randomness, tokens), strict=True
    ):
        assert actual == {
            "encoding": name,
            "p_value": pytest.approx(p, rel=0.015, abs=1e-200),
        }


def test_all_spans_match_reference(spark):
    alphabets = [encoding.alphabet for encoding in ENCODINGS]
    keys = [
        key(seed, 16 + seed % 60, alphabets[seed % len(alphabets)])
        for seed in range(200)
    ]
    templates = ["é {} and {}== 🙂", "see {}, token: {}", "{}\n{}"]
    texts = [
        templates[i % 3].format(NON_SECRET_TOKENS[i % len(NON_SECRET_TOKENS)], secret)
        for i, secret in enumerate(keys)
    ]
    rows = collect_by_id(with_secrets(make_documents_df(spark, texts)))
    assert [
        [tuple(span.values()) for span in row["secrets"]] for row in rows
    ] == reference_spans(texts)
    assert {span["kind"] for row in rows for span in row["secrets"]} == {
        "assign",
        "hex",
        "random",
    }


def test_cutoffs_match_benjamini_hochberg(spark):
    tokens = [key(seed, 24) for seed in range(100)] + [
        "".join(generate_words(seed, 6)).title() for seed in range(100)
    ]
    tokens = [
        token
        for token, row in zip(tokens, compute_p_values(spark, tokens), strict=True)
        if row["encoding"] == "base62"
    ]
    p_value_buckets = sorted(
        (
            int(-4 * np.log2(max(row["p_value"], 2**-64)))
            for row in compute_p_values(spark, tokens)
        ),
        reverse=True,
    )
    alpha_per_rank = FALSE_DISCOVERY_RATE / len(tokens)
    significant_buckets = [
        bucket
        for rank, bucket in enumerate(p_value_buckets, 1)
        if 2 ** (-bucket / 4) <= alpha_per_rank * rank
    ]
    assert fit_cutoffs(make_documents_df(spark, tokens)) == {
        "base62/0": min(significant_buckets)
    }


def test_detects_random_keys_and_ignores_non_secret_tokens(spark):
    keys = [
        key(seed, 24 + seed % 40, encoding.alphabet)
        for encoding in ENCODINGS[1:]
        for seed in range(30)
    ]
    rows = collect_by_id(
        with_secrets(
            make_documents_df(
                spark, [f"é {token} x" for token in [*NON_SECRET_TOKENS, *keys]]
            )
        )
    )
    assert [row["secrets"] for row in rows[: len(NON_SECRET_TOKENS)]] == [[]] * len(
        NON_SECRET_TOKENS
    )
    spans = [{"kind": "random", "start": 2, "end": 2 + len(token)} for token in keys]
    assert (
        np.mean(
            [
                span in row["secrets"]
                for span, row in zip(spans, rows[len(NON_SECRET_TOKENS) :], strict=True)
            ]
        )
        >= 0.97
    )


def test_detects_16_character_keys_but_not_words_of_same_length(spark):
    texts = [
        "misunderstandings",
        "Responsibilities",
        *(key(seed, 16) for seed in range(200)),
    ]
    detected = [
        bool(row["secrets"])
        for row in collect_by_id(with_secrets(make_documents_df(spark, texts)))
    ]
    assert detected[:2] == [False, False] and np.mean(detected[2:]) >= 0.9


def test_rule_spans_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    parts = [
        "token",
        "API_KEY",
        "secret",
        "ſecret",
        " : ",
        "AKIA",
        "0123abcd",
        "Q7Z9X2M4",
        *'="🙂 \n.',
    ]
    texts = [
        None,
        "",
        "token=secret: abcdefghijklmnop",
        *("".join(rng.choices(parts, k=40)) for _ in range(300)),
    ]
    texts.append(generate_text(1, 20_000) + " 0123456789abcdef" * 20_000)
    docs = add_conflicting_columns(
        make_documents_df(spark, [*texts, (3, texts[3]), (None, texts[4])])
    )
    rows = collect_by_id(with_secrets(docs))
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert [
            tuple(span.values()) for span in row["secrets"] if span["kind"] != "random"
        ] == find_rule_spans(row["text"])


def test_assignment_span_includes_name_and_min_length_applies_only_to_value(spark):
    texts = [
        "🙂 Token = 'aaaabbbbcccc'",
        "password=aaaabbbbccc",
        "api_key:0123456789abcdef",
    ]
    rows = collect_by_id(with_secrets(make_documents_df(spark, texts)))
    expected = [[("assign", 2, 23)], [], [("assign", 0, 24), ("hex", 8, 24)]]
    assert [
        [tuple(span.values()) for span in row["secrets"]] for row in rows
    ] == expected


def test_redaction_replaces_each_merged_span_once(spark):
    hex_key = key(1, 40, "0123456789abcdef")
    cases = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        hex_key: "#",
        f'🙂 token = "x.{hex_key}.{hex_key}.y" and {key(2)}!': '🙂 token = "#" and #!',
        f"\ufeff{hex_key}\ufeff": "\ufeff#\ufeff",
        "é 0123456789abcdef" * 20_000: "é #" * 20_000,
    }
    docs = add_conflicting_columns(make_documents_df(spark, list(cases)))
    assert [
        row["text"] for row in collect_by_id(redact_secrets(docs, marker="#"))
    ] == list(cases.values())


def test_empty_input_returns_no_rows(spark):
    assert redact_secrets(make_documents_df(spark, [])).isEmpty()


def test_corpus_findings_match_reference(spark, sample_extract):
    def format_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    def build_expected_row(doc, all_spans):
        rule_spans = find_rule_spans(doc["text"])
        counts = (sum(span[0] == kind for span in rule_spans) for kind in RULES)
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(format_spans(rule_spans).encode()).hexdigest(),
            format_spans(all_spans),
        )

    docs = table(sample_extract, "documents")
    result_df = queries.secret_findings(spark, sample_extract)
    assert not re.search("Python|Exchange", get_query_plan(result_df, "simple"))
    assert collect_rows(result_df) == sorted(
        map(build_expected_row, docs, reference_spans([doc["text"] for doc in docs]))
    )
