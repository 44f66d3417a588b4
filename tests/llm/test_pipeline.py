import pytest

import corpus_pipeline
from schemewatch.operators.frames import constant_frame
from tests.llm.support import collect_by_id, generate_text, add_conflicting_columns

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Synthetic test data: a placeholder for abusive text and a fake password.
ABUSIVE_TEXT = " grumblet snarkish grumblet"
SECRET_TEXT = ' password = "made-up-for-tests"'


def write_corpus(spark, corpus_dir, texts, labels, benchmark_items):
    docs = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in texts
    ]
    tables = {
        "documents": add_conflicting_columns(
            constant_frame(spark, docs, DOCUMENT_SCHEMA)
        ),
        "labels": constant_frame(
            spark, labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": constant_frame(
            spark, benchmark_items, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


@pytest.fixture(scope="module")
def stage_results(spark, tmp_path_factory):
    long_text = generate_text(200, 5000)
    texts = [
        (seed, generate_text(seed) + ABUSIVE_TEXT * (seed < 10)) for seed in range(60)
    ]
    texts += [
        (100, generate_text(100) + ABUSIVE_TEXT),
        (101, long_text),
        (102, long_text + " More."),
        (103, generate_text(30)),
        (59, generate_text(59)),
    ]
    texts += [
        (104, f"{generate_text(104)} {generate_text(900, 3)}"),
        (105, generate_text(105) + SECRET_TEXT),
    ]
    texts += [(106, None), (107, ""), (None, generate_text(108))]
    labels = [(seed, 1, int(seed < 10)) for seed in range(60)] + [(106, None, None)]
    corpus_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        texts,
        labels,
        [(0, generate_text(900, 3))],
    )
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    results = {}
    results["input"] = collect_by_id(docs)
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs = spark.read.parquet(f"{corpus_dir}/{name}")
        results[name] = collect_by_id(docs)
    return list(results.values())


@pytest.mark.parametrize(
    ("stage_no", "dropped"),
    [(1, [*range(10), 100]), (2, [59, 102, 103, 107]), (3, [104])],
)
def test_filter_stage_drops_expected_rows_and_preserves_others(
    stage_results, stage_no, dropped
):
    unmatched_rows = list(stage_results[stage_no - 1])
    for row in stage_results[stage_no]:
        unmatched_rows.remove(row)
    assert [row["doc_id"] for row in unmatched_rows] == dropped


def test_secrets_are_redacted(stage_results):
    text = generate_text(105) + ' password = "[REDACTED]"'
    expected = [
        row | {"text": text, "n_chars": len(text)} if row["doc_id"] == 105 else row
        for row in stage_results[3]
    ]
    assert stage_results[4] == expected


def test_remaining_documents_are_tokenised(stage_results):
    assert [row["text"] for row in stage_results[5]] == [
        row["text"] for row in stage_results[4]
    ]
    for row in stage_results[5]:
        assert row["decodes_to_text"] and row["n_tokens"] == len(row["token_ids"])
        assert (row["n_tokens"] > 0) == bool(row["text"])


def test_end_to_end_run_applies_every_stage(spark, tmp_path):
    texts = [
        (seed, generate_text(seed) + ABUSIVE_TEXT * (seed < 10)) for seed in range(40)
    ] + [(40, generate_text(20)), (41, "So" + SECRET_TEXT)]
    labels = [(seed, 1, int(seed < 10)) for seed in range(40)]
    rows = collect_by_id(
        corpus_pipeline.run(
            spark,
            write_corpus(spark, tmp_path, texts, labels, [(0, generate_text(39))]),
        )
    )
    assert [row["doc_id"] for row in rows] == [*range(10, 39), 41]
    assert "[REDACTED]" in rows[-1]["text"] and all(
        row["decodes_to_text"] for row in rows
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert "token_ids" in result_df.columns and result_df.isEmpty()
