"""Writing quality scores from cumulative-link ordinal regression on graded ratings. Higher is better."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemewatch.llm.cumulative_link import SparseRows
from schemewatch.llm.documents import text_or_empty, with_derived_columns
from schemewatch.llm.ordinal import (
    MAX_EXAMPLES,
    OrdinalModel,
    count_hashed_features,
    build_training_set,
)
from schemewatch.llm.tokens import (
    SYMBOL,
    RollingHasher,
    ngram_starts,
    splitmix64,
    tokenize,
)

# Added to each text's token count to avoid extreme frequencies in very short texts.
_SMOOTHING_TOKENS = 20


def extract_style_features(texts: list[str]) -> SparseRows:
    """Return square-root-scaled frequencies of tokens and token-shape bigrams.

    A symbol's shape is the symbol itself. A word's shape is its capitalisation and whether it repeats the previous
    token, which captures all-caps text, keyword stuffing and navigation menus in any language.
    """
    tokens = tokenize(texts)
    bigram_starts = ngram_starts(tokens.text_no, 2)
    is_repeat = np.zeros(len(tokens.word), bool)
    is_repeat[bigram_starts + 1] = (
        tokens.word[bigram_starts] == tokens.word[bigram_starts + 1]
    )
    shape_hasher = RollingHasher(
        np.where(
            tokens.shape == SYMBOL,
            tokens.word,
            splitmix64(2 * tokens.shape + is_repeat),
        )
    )
    occurrences = [
        (tokens.text_no, tokens.word),
        (tokens.text_no[bigram_starts], shape_hasher(bigram_starts, bigram_starts + 2)),
    ]
    row, feature, count = count_hashed_features(occurrences)
    return SparseRows(
        row,
        feature,
        np.sqrt(count / (np.bincount(tokens.text_no)[row] + _SMOOTHING_TOKENS)),
    )


def fit_quality_model(
    docs: DataFrame, ratings: DataFrame, max_examples: int = MAX_EXAMPLES
) -> OrdinalModel:
    """Fit a model on up to `max_examples` rows of `ratings` (doc_id, grade). With no ratings, it predicts grade 0."""
    return build_training_set(docs, ratings, extract_style_features, max_examples).fit()


def with_quality(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (of `min_grade` or higher) and `selected`, without a shuffle.

    `min_grade` defaults to the model's highest grade. The `min_probability` threshold is inclusive.
    Null, empty or blank texts get the lowest grade and are never selected. Identical texts get identical scores.
    """
    target_grade = model.grades[-1] if min_grade is None else min_grade
    is_blank = ~text_or_empty().rlike(r"(?U)\S")

    def build_columns(score: Column) -> dict[str, Column]:
        probability = F.when(is_blank, 0.0).otherwise(
            model.at_least(score, target_grade)
        )
        return {
            "expected_grade": F.when(is_blank, float(model.grades[0])).otherwise(
                model.expected_grade(score)
            ),
            "tail_probability": probability,
            "selected": ~is_blank & (probability >= min_probability),
        }

    return with_derived_columns(docs, model.score(), build_columns)
