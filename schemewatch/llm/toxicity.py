"""Score document toxicity with cumulative-link ordinal regression on word features. Severity 0 is non-toxic."""

from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame

from schemewatch.llm.cumulative_link import SparseRows
from schemewatch.llm.documents import with_derived_columns
from schemewatch.llm.ordinal import (
    MAX_EXAMPLES,
    OrdinalModel,
    TrainingSet,
    count_hashed_features,
    build_training_set,
)
from schemewatch.llm.tokens import SYMBOL, tokenize

# Assumes a false negative (keeping a toxic document) costs four times as much as a false positive.
REJECTION_THRESHOLD = 0.2
PASSAGE_CHARACTERS = 3000
_STEM_LENGTHS = range(4, 9)
_SHORT_TEXT_WORDS = 150


def extract_word_features(texts: list[str]) -> SparseRows:
    """Count words and word prefixes. Prefixes let inflected forms share weights in any language.

    Length normalisation is mild so that toxic content is not diluted in a long text.
    """
    tokens = tokenize(texts)
    words = tokens.where(tokens.shape != SYMBOL)
    row, feature, count = count_hashed_features(
        [(words.text_no, words.word), *map(words.beginnings, _STEM_LENGTHS)]
    )
    length_norm = np.maximum(np.bincount(words.text_no), _SHORT_TEXT_WORDS) ** 0.25
    return SparseRows(row, feature, np.log2(1 + count) / length_norm[row])


def _grade_by_intensity(training_set: TrainingSet) -> TrainingSet:
    """Convert binary labels to three grades by promoting toxic examples that score above their median to grade 2."""
    scores = training_set.examples.dot(
        training_set.fit().weights, len(training_set.grades)
    )
    is_toxic = training_set.grades == 1
    return replace(
        training_set,
        grades=training_set.grades
        + (is_toxic & (scores > np.median(scores[is_toxic]))),
    )


def fit_severity_model(
    docs: DataFrame, ratings: DataFrame, max_examples: int = MAX_EXAMPLES
) -> OrdinalModel:
    """Fit a severity model on at most `max_examples` rows of `ratings` (doc_id, grade).

    With no ratings, every document is scored as non-toxic. If the labels are binary, the toxic examples are split
    into mild (1) and severe (2).
    """
    training_set = build_training_set(
        docs, ratings, extract_word_features, max_examples
    )
    graded_set = (
        _grade_by_intensity(training_set)
        if set(training_set.grades) == {0, 1}
        else training_set
    )
    return replace(graded_set.fit(), passage_length=PASSAGE_CHARACTERS)


def with_severity(
    docs: DataFrame,
    model: OrdinalModel,
    rejection_threshold: float = REJECTION_THRESHOLD,
) -> DataFrame:
    """Add `expected_severity`, `toxic_probability` (of any grade above 0) and `toxic`, without a shuffle.

    A null or empty text has no features and scores like a text with no toxic content. Identical texts get the same
    score, and `rejection_threshold` is inclusive. A long text is scored across all its passages.
    """

    def build_severity_columns(score: Column) -> dict[str, Column]:
        probability = model.at_least(score, 1)
        return {
            "expected_severity": model.expected_grade(score),
            "toxic_probability": probability,
            "toxic": probability >= rejection_threshold,
        }

    return with_derived_columns(docs, model.score(), build_severity_columns)


def drop_toxic(
    docs: DataFrame,
    model: OrdinalModel,
    rejection_threshold: float = REJECTION_THRESHOLD,
) -> DataFrame:
    """Filter out the rows that `with_severity` would flag as toxic, leaving the rest unchanged."""
    return docs.where(model.at_least(model.score(), 1) < rejection_threshold)
