"""Ordinal regression on hashed text features, trained on a bounded sample of rated documents to score a full corpus.

Spark draws the sample, hashes its text features and tests each one for a trend with the grade. All significant features
are selected, and only their values in the sample are collected for fitting, so the sample also bounds the model size.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemewatch.llm.batches import (
    iter_block_slices,
    decode_texts,
    flat_map_texts,
    map_text_blocks,
    text_bytes,
)
from schemewatch.llm.cumulative_link import SparseRows, fit_cumulative_link
from schemewatch.llm.tokens import index_in
from schemewatch.operators.tasks import Columns, map_batches
from schemewatch.storage.scratch import checkpoint

MAX_EXAMPLES = 20_000
HASH_BITS = 40
# Chi-squared critical value for p = 0.0005: one in two thousand unrelated features reaches it by chance.
_MIN_EVIDENCE = 12
# A feature that occurs in this many examples has its scale shrunk by half.
_SHRINKAGE_PSEUDOCOUNT = 5
_RIDGE_PENALTY = 0.01

Featurizer = Callable[[list[str]], SparseRows]


def count_hashed_features(
    occurrences: Iterable[tuple[np.ndarray, np.ndarray]],
) -> SparseRows:
    """Count feature occurrences per text, given pairs of arrays of text indices and 64-bit feature hashes."""
    keys = [
        text_idx << HASH_BITS | (hashes >> 64 - HASH_BITS).view(np.int64)
        for text_idx, hashes in occurrences
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return SparseRows(keys >> HASH_BITS, keys & 2**HASH_BITS - 1, counts)


@dataclass(frozen=True)
class FeatureSpace:
    """The hashed features selected for a model.

    Each feature is scaled by its univariate slope against the grade, so that the ridge penalty shrinks informative
    features less (Wang and Manning, 2012).
    """

    featurize: Featurizer
    hashes: np.ndarray
    scales: np.ndarray

    def matrix(self, texts: list[str]) -> SparseRows:
        row, hashes, value = self.featurize(texts)
        column = index_in(hashes, self.hashes)
        is_selected = column >= 0
        return SparseRows(
            row[is_selected],
            column[is_selected],
            value[is_selected] * self.scales[column[is_selected]],
        )


def _split_passages(text: str, length: int) -> list[str]:
    """Split the whole text into passages of at most `length` characters that overlap by at least 25%."""
    last_start = max(len(text) - length, 0)
    starts = np.linspace(
        0, last_start, math.ceil(last_start / (0.75 * length)) + 1, dtype=int
    )
    return [text[start : start + length] for start in starts]


@dataclass(frozen=True)
class OrdinalModel:
    """A cumulative link model with one weight vector for all grades and a threshold between adjacent grades.

    If `passage_length` is set, longer texts are split into passages and scored by the mean of their odds. This keeps
    noise from accumulating with text length. To decide the outcome, one passage out of n needs n times the odds that
    it would need on its own.
    """

    space: FeatureSpace
    weights: np.ndarray
    grades: list[int]
    thresholds: list[float]
    passage_length: int | None = None

    def scores(self, texts: list[str]) -> np.ndarray:
        if self.passage_length is None:
            return self.space.matrix(texts).dot(self.weights, len(texts))
        passages = [_split_passages(text, self.passage_length) for text in texts]
        counts = np.fromiter(map(len, passages), int)
        scores = self.space.matrix(list(chain.from_iterable(passages))).dot(
            self.weights, counts.sum()
        )
        return np.logaddexp.reduceat(scores, np.cumsum(counts) - counts) - np.log(
            counts
        )

    def score(self) -> Column:
        """Return the latent score of each row's `text`, on the same scale as the thresholds."""
        return map_text_blocks(lambda texts: self.scores(decode_texts(texts)), "double")

    def at_least(self, score: Column, grade: int) -> Column:
        """Return the probability that the grade is at least `grade`."""
        num_lower_grades = sum(known_grade < grade for known_grade in self.grades)
        if num_lower_grades in (0, len(self.grades)):
            return F.lit(float(num_lower_grades == 0))
        return 1 / (1 + F.exp(self.thresholds[num_lower_grades - 1] - score))

    def expected_grade(self, score: Column) -> Column:
        increments = (
            (higher - lower) * self.at_least(score, higher)
            for lower, higher in pairwise(self.grades)
        )
        return sum(increments, F.lit(float(self.grades[0])))


@dataclass(frozen=True)
class TrainingSet:
    space: FeatureSpace
    examples: SparseRows
    grades: np.ndarray

    def fit(self) -> OrdinalModel:
        """Fit an ordinal model. With a single distinct grade it predicts that grade; with no examples it predicts 0."""
        grades, levels = np.unique(self.grades, return_inverse=True)
        weights, thresholds = fit_cumulative_link(
            self.examples, levels, len(self.space.hashes), _RIDGE_PENALTY
        )
        return OrdinalModel(
            self.space, weights, grades.tolist() or [0], thresholds.tolist()
        )


def _sample_labeled_docs(
    docs: DataFrame, ratings: DataFrame, max_examples: int
) -> DataFrame:
    grades = (
        ratings.dropna(subset=["doc_id", "grade"])
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
    )
    sampled_grades = grades.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    labeled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_grades), "doc_id"
    )
    return checkpoint(
        labeled_docs.groupBy("doc_id", "grade").agg(F.min("text").alias("text"))
    )


def _select_features(
    sample: DataFrame, featurize: Featurizer, grades: np.ndarray
) -> FeatureSpace:
    """Select features with the Cochran-Armitage trend test, at the grade cutoff that maximises each one's statistic.

    The statistic is discounted by one example, so a feature that occurs in only one example is never selected.
    """
    positive_rates = {
        cutoff: float(np.mean(grades > cutoff))
        for cutoff in np.unique(grades)[:-1].tolist()
    }
    if not positive_rates:
        return FeatureSpace(featurize, np.zeros(0, np.int64), np.zeros(0))

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for texts, text_grades in (batch.columns for batch in batches):
            for block in iter_block_slices(texts):
                row, hashes, x = featurize(decode_texts(texts[block]))
                grade = text_grades[block].to_numpy()[row]
                hashes, column = np.unique(hashes, return_inverse=True)
                terms = {"n": None, "x": x, "xx": x * x}
                terms |= {
                    f"xy{cutoff}": x * ((grade > cutoff) - rate)
                    for cutoff, rate in positive_rates.items()
                }
                yield {"hash": hashes} | {
                    name: np.bincount(column, values) for name, values in terms.items()
                }

    doc_freq, sum_x, sum_xx = map(F.sum, ("n", "x", "xx"))

    def compute_trend(cutoff: int, rate: float) -> Column:
        slope = F.sum(f"xy{cutoff}") / (sum_xx - sum_x * sum_x / len(grades) + 1e-9)
        chi_squared = (
            slope
            * F.sum(f"xy{cutoff}")
            / (rate * (1 - rate))
            * (doc_freq - 1)
            / doc_freq
        )
        scale = slope * doc_freq / (doc_freq + _SHRINKAGE_PSEUDOCOUNT)
        return F.struct(
            chi_squared.cast("float").alias("evidence"),
            scale.cast("float").alias("scale"),
        )

    schema = ", ".join(
        [
            "hash bigint, n bigint, x double, xx double",
            *(f"`xy{cutoff}` double" for cutoff in positive_rates),
        ]
    )
    partial_sums = map_batches(
        sample.select(text_bytes(), "grade"), compute_partial_sums, schema
    ).groupBy("hash")
    trends = partial_sums.agg(
        F.array_max(F.array(*starmap(compute_trend, positive_rates.items()))).alias(
            "best"
        )
    ).select("hash", "best.*")
    selected = (
        trends.where(F.col("evidence") >= _MIN_EVIDENCE).toArrow().sort_by("hash")
    )
    return FeatureSpace(
        featurize, selected["hash"].to_numpy(), selected["scale"].to_numpy()
    )


def build_training_set(
    docs: DataFrame,
    ratings: DataFrame,
    featurize: Featurizer,
    max_examples: int = MAX_EXAMPLES,
) -> TrainingSet:
    """Build a training set from up to `max_examples` documents in `ratings` (doc_id, grade), sampled by id hash.

    Grades can be any integers. Ratings with a null field or no matching document are ignored. Duplicate ids are
    resolved to the highest grade and the lexicographically smallest text.
    """
    sample = _sample_labeled_docs(docs, ratings, max_examples)
    labels = sample.select("doc_id", "grade").toArrow().sort_by("doc_id")
    grades = labels["grade"].to_numpy()
    feature_space = _select_features(sample, featurize, grades)

    def extract_features(texts: list[str]) -> tuple[np.ndarray, Columns]:
        row, column, value = feature_space.matrix(texts)
        return row, {"feature": column, "value": value.astype(np.float32)}

    matrix = flat_map_texts(
        sample, F.col("doc_id"), extract_features, "feature int, value float"
    ).toArrow()
    row = np.searchsorted(labels["doc_id"].to_numpy(), matrix["doc_id"].to_numpy())
    order = np.argsort(row, kind="stable")
    examples = SparseRows(
        row[order],
        matrix["feature"].to_numpy()[order],
        matrix["value"].to_numpy()[order],
    )
    return TrainingSet(feature_space, examples, grades)
