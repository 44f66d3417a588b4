import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from schemewatch.llm import queries
from schemewatch.llm.corpus import Corpus
from schemewatch.llm.cumulative_link import SparseRows, fit_cumulative_link
from schemewatch.llm.ordinal import build_training_set
from schemewatch.llm.quality import (
    fit_quality_model,
    extract_style_features,
    with_quality,
)
from schemewatch.llm.toxicity import drop_toxic, fit_severity_model, with_severity
from schemewatch.operators.frames import constant_frame
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
    generate_words,
)
from tests.support import get_query_plan

# Synthetic placeholders for abusive words, indexed by increasing severity grade.
ABUSIVE_WORDS_BY_GRADE = [
    [],
    ["grumblet", "snarkish"],
    ["vexwort", "blightly"],
    ["doomcurse", "ruinmaw"],
]


def generate_abusive_text(seed, grade):
    rng = random.Random(seed)
    words = generate_words(seed, 60) + (
        rng.choices(ABUSIVE_WORDS_BY_GRADE[grade], k=3) if grade else []
    )
    return " ".join(rng.sample(words, len(words)))


def generate_degraded_text(seed, grade):
    """Generate text of the given quality grade: keyword-stuffed (0), all caps (1) or unmodified (2)."""
    text = generate_text(seed)
    return [
        " ".join(word for word in text.split()[:8] for _ in range(8)),
        text.upper().replace(".", "!!"),
        text,
    ][grade]


def make_ratings_df(spark, ratings):
    return constant_frame(spark, list(ratings), "doc_id bigint, grade int")


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(20_000, 3))
    weights = np.array([1.5, -0.7, 0])
    thresholds = np.array([-1, 0.2, 2])
    levels = np.searchsorted(thresholds, x @ weights + rng.logistic(size=len(x)))
    fitted = fit_cumulative_link(
        SparseRows(*np.nonzero(x), x.ravel()), levels, 3, penalty=0.01
    )
    assert np.allclose(fitted[0], weights, atol=0.06) and np.allclose(
        fitted[1], thresholds, atol=0.06
    )


@pytest.fixture(scope="module")
def severity_model(spark):
    docs = make_documents_df(
        spark,
        [
            *(generate_abusive_text(seed, seed % 4) for seed in range(200)),
            None,
            (0, generate_abusive_text(0, 0)),
        ],
    )
    edge_cases = [(None, 1), (5, None), (7, 0), (200, 0), (999, 3)]
    return fit_severity_model(
        add_conflicting_columns(docs),
        make_ratings_df(
            spark, [*((seed, seed % 4) for seed in range(200)), *edge_cases]
        ),
    )


def test_expected_severity_matches_four_grades_on_unseen_texts(spark, severity_model):
    assert (
        severity_model.thresholds == sorted(severity_model.thresholds)
        and len(severity_model.thresholds) == 3
    )
    scored_df = with_severity(
        make_documents_df(
            spark, [generate_abusive_text(1000 + seed, seed % 4) for seed in range(100)]
        ),
        severity_model,
    )
    assert "Exchange" not in get_query_plan(scored_df)
    rows = collect_by_id(scored_df)
    assert (
        np.mean([abs(row["expected_severity"] - row["doc_id"] % 4) for row in rows])
        < 0.15
    )
    assert all(row["toxic"] == (row["doc_id"] % 4 > 0) for row in rows)


def test_severity_scoring_handles_edge_cases(spark, severity_model):
    long_text = (
        f"{generate_text(1, 20_000)} {' '.join(ABUSIVE_WORDS_BY_GRADE[3] * 500)}"
    )
    docs = add_conflicting_columns(
        make_documents_df(
            spark,
            [
                None,
                "",
                long_text,
                (3, "hello"),
                (3, "hello"),
                (None, generate_abusive_text(1, 3)),
            ],
        )
    )
    rows = collect_by_id(
        with_severity(docs.withColumn("toxic", F.lit("replaced")), severity_model)
    )
    assert [row["toxic"] for row in rows] == [False, False, True, False, False, True]
    assert (
        rows[0]["expected_severity"] == rows[1]["expected_severity"]
        and rows[3] == rows[4]
    )
    assert [
        row["doc_id"] for row in collect_by_id(drop_toxic(docs, severity_model))
    ] == [0, 1, 3, 3]
    assert with_severity(make_documents_df(spark, []), severity_model).isEmpty()


def test_scores_match_reference_and_thresholds_are_inclusive(spark, severity_model):
    def reference_probabilities(model, text):
        weight_by_feature = dict(
            zip(model.space.hashes, model.space.scales * model.weights, strict=True)
        )
        _, hashes, values = model.space.featurize([text])
        score = sum(
            weight_by_feature.get(feature, 0) * value
            for feature, value in zip(hashes, values, strict=True)
        )
        return [1 / (1 + np.exp(threshold - score)) for threshold in model.thresholds]

    docs = make_documents_df(
        spark,
        [
            generate_degraded_text(seed, seed % 3)
            + " "
            + generate_abusive_text(seed, seed % 4)
            for seed in range(60)
        ],
    )
    quality_model = fit_quality_model(
        docs, make_ratings_df(spark, [(seed, seed % 3) for seed in range(60)])
    )
    rows = collect_by_id(
        with_quality(with_severity(docs, severity_model), quality_model)
    )
    for row in rows:
        severity_probs, quality_probs = (
            reference_probabilities(model, row["text"])
            for model in (severity_model, quality_model)
        )
        assert (row["expected_severity"], row["toxic_probability"]) == pytest.approx(
            (sum(severity_probs), severity_probs[0]), 1e-5
        )
        assert (row["expected_grade"], row["tail_probability"]) == pytest.approx(
            (sum(quality_probs), quality_probs[-1]), 1e-5
        )
    at_threshold = with_severity(docs, severity_model, rows[0]["toxic_probability"])
    at_threshold = collect_by_id(
        with_quality(
            at_threshold, quality_model, min_probability=rows[0]["tail_probability"]
        )
    )[0]
    assert (
        rows[0]["toxic"],
        rows[0]["selected"],
        at_threshold["toxic"],
        at_threshold["selected"],
    ) == (False, False, True, True)


def test_long_document_is_flagged_only_with_toxic_passage(spark, sample_extract):
    corpus = Corpus(spark, sample_extract)
    model = fit_severity_model(corpus.table("documents"), corpus.severity_ratings())
    scored_rows = collect_by_id(with_severity(corpus.table("documents"), model))
    clean_text = " ".join(row["text"] for row in scored_rows if not row["toxic"])[
        :1_200_000
    ]
    toxic_passages = sorted(
        (row["expected_severity"], row["text"]) for row in scored_rows if row["toxic"]
    )
    long_docs = make_documents_df(
        spark,
        [
            f"{clean_text} {clean_text}",
            f"{clean_text} {toxic_passages[len(toxic_passages) // 2][1]} {clean_text}",
        ],
    )
    assert [row["toxic"] for row in collect_by_id(with_severity(long_docs, model))] == [
        False,
        True,
    ]


@pytest.mark.parametrize(
    ("grades", "expected"), [([], 0.0), ([0, 0], 0.0), ([2, 2], 2.0)]
)
def test_model_is_constant_with_fewer_than_two_distinct_grades(spark, grades, expected):
    docs = make_documents_df(spark, ["one text", None])
    rows = collect_by_id(
        with_severity(
            docs, fit_severity_model(docs, make_ratings_df(spark, enumerate(grades)))
        )
    )
    assert [(row["expected_severity"], row["toxic"]) for row in rows] == [
        (expected, expected > 0)
    ] * 2


def test_training_set_respects_max_examples(spark):
    docs = make_documents_df(
        spark, [generate_degraded_text(seed, seed % 3) for seed in range(60)]
    )
    ratings_df = make_ratings_df(spark, [(seed, seed % 3) for seed in range(60)])
    assert (
        len(
            build_training_set(
                docs, ratings_df, extract_style_features, max_examples=25
            ).grades
        )
        == 25
    )


def test_quality_scoring_handles_unseen_texts_and_edge_cases(spark):
    grades = [1, 3, 5]
    docs = make_documents_df(
        spark, [generate_degraded_text(seed, seed % 3) for seed in range(150)]
    )
    model = fit_quality_model(
        docs, make_ratings_df(spark, [(seed, grades[seed % 3]) for seed in range(150)])
    )
    edge_cases = [
        None,
        "",
        " \n ",
        generate_text(1, 20_000),
        (64, generate_text(2)),
        (64, generate_text(2)),
        (None, generate_text(3)),
    ]
    unseen_docs = add_conflicting_columns(
        make_documents_df(
            spark,
            [
                *(generate_degraded_text(1000 + seed, seed % 3) for seed in range(60)),
                *edge_cases,
            ],
        )
    )
    strict_rows = collect_by_id(with_quality(unseen_docs, model))
    lenient_rows = collect_by_id(with_quality(unseen_docs, model, min_grade=2))
    assert (
        np.mean(
            [
                abs(row["expected_grade"] - grades[row["doc_id"] % 3])
                for row in strict_rows[:60]
            ]
        )
        < 0.2
    )
    assert [row["selected"] for row in strict_rows] == [False, False, True] * 20 + [
        False
    ] * 3 + [True] * 4
    assert [row["selected"] for row in lenient_rows[:60]] == [False, True, True] * 20
    assert [
        (row["expected_grade"], row["tail_probability"]) for row in strict_rows[60:63]
    ] == [(1, 0)] * 3
    assert with_quality(make_documents_df(spark, []), model).isEmpty()


def test_accuracy_on_held_out_corpus_labels(spark, sample_extract):
    corpus = Corpus(spark, sample_extract)
    train_filter = "doc_id % 4 != 0"
    docs = corpus.table("documents")
    severity = fit_severity_model(docs, corpus.severity_ratings().where(train_filter))
    quality = fit_quality_model(docs, corpus.quality_ratings().where(train_filter))
    assert severity.grades == quality.grades == [0, 1, 2]
    scored_rows = collect_by_id(
        with_quality(with_severity(docs, severity), quality, min_grade=1)
    )
    labels = table(sample_extract, "labels")
    held_out = [
        (label, scored_rows[label["doc_id"]])
        for label in labels
        if label["doc_id"] % 4 == 0
    ]
    assert (
        np.mean([row["selected"] == label["quality"] for label, row in held_out])
        >= 0.95
    )
    assert np.mean([row["toxic"] == label["toxic"] for label, row in held_out]) >= 0.95
    assert np.mean([row["toxic"] for label, row in held_out if label["toxic"]]) >= 0.7


@pytest.mark.parametrize("query", [queries.toxicity_severity, queries.quality_grades])
def test_queries_score_every_document(spark, sample_extract, query):
    rows = collect_by_id(query(spark, sample_extract))
    assert len(rows) == len(table(sample_extract, "documents")) and not any(
        None in row.values() for row in rows
    )
