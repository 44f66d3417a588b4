"""Classify complaints by description, since the indicators miss complaints with a missing or incorrect type."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemewatch.functions.periods import timestamp_ntz_literal
from schemewatch.functions.text import normalized_key
from schemewatch.operators.batches import LOAD_TIME
from schemewatch.operators.skew import lookup_join, bucket_by_hash, salted_join
from schemewatch.storage.scratch import checkpoint

# The (word, type) counts are sparse, so the usual Laplace smoothing of 1 would dominate the counts of rare types.
_SMOOTHING = 0.01


def _compute_word_weights(training_df: DataFrame, type_stats: DataFrame) -> DataFrame:
    """Return each observed (word, type) pair's log-likelihood `gain` over an unseen word, plus the per-type terms."""
    word_counts = checkpoint(
        training_df.select("type", F.explode("words").alias("word"))
        .groupBy("word", "type")
        .count()
    )
    vocab_size = word_counts.agg(F.count_distinct("word")).scalar()
    return salted_join(word_counts, type_stats, ["type"], by="word").select(
        "word",
        "type",
        F.log1p(F.col("count") / _SMOOTHING).alias("gain"),
        F.log("complaints").alias("prior"),
        F.log(F.col("length") / _SMOOTHING + vocab_size).alias("cost_per_word"),
    )


def _predict_types(word_sets: DataFrame, weights: DataFrame) -> DataFrame:
    """Predict the most likely `type` for each `word_set` with a known word. Ties go to the last type alphabetically."""
    words = word_sets.select(
        "word_set", F.size("words").alias("size"), F.explode("words").alias("word")
    )
    matched = lookup_join(words, weights, ["word"], bucket_by_hash("word_set"))
    # Sum as decimals so that ties are exact regardless of row order.
    log_likelihood = F.expr(
        "sum(CAST(gain AS decimal(18,9))) + max(prior - size * cost_per_word) AS likelihood"
    )
    type_scores = matched.groupBy("word_set", "type").agg(log_likelihood)
    return type_scores.groupBy("word_set").agg(
        F.max_by("type", F.struct("likelihood", "type")).alias("type")
    )


def suggest_types(complaints: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Return `filed_type` and `suggested_type` for complaints with a description, loaded from `training_cutoff` on.

    Trains a multinomial naive Bayes model on the distinct words of each labeled complaint loaded before the cutoff.
    Counts stay in a DataFrame, so the number of words and types is not capped. Suggests the most likely type that
    shares a word with the description, falling back to the most frequent type. Type spellings are normalized, and each
    distinct word set is scored only once.
    """
    words = F.regexp_extract_all(
        F.lower("description_of_complaint"), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    tokenized = complaints.where("description_of_complaint IS NOT NULL").select(
        "row_id",
        (F.col(LOAD_TIME) >= timestamp_ntz_literal(training_cutoff)).alias("is_new"),
        normalized_key("type_of_complaint").alias("filed_type"),
        F.sort_array(F.array_distinct(words)).alias("words"),
    )
    training_df = tokenized.where(
        "NOT is_new AND filed_type IS NOT NULL"
    ).withColumnRenamed("filed_type", "type")
    type_aggs = F.count("*").alias("complaints"), F.sum(F.size("words")).alias("length")
    type_stats = checkpoint(training_df.groupBy("type").agg(*type_aggs))
    new_df = tokenized.where("is_new").withColumn(
        "word_set", F.unhex(F.md5(F.array_join("words", " ")))
    )
    predictions = _predict_types(
        new_df.select("word_set", "words").distinct(),
        _compute_word_weights(training_df, type_stats),
    )
    most_frequent_type = type_stats.agg(
        F.min_by("type", F.struct(-F.col("complaints"), "type"))
    ).scalar()
    suggestion = F.coalesce("type", most_frequent_type).alias("suggested_type")
    scored = lookup_join(
        new_df.drop("words"),
        predictions,
        ["word_set"],
        bucket_by_hash("row_id"),
        "left",
    )
    return scored.select("row_id", "filed_type", suggestion)
