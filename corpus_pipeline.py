"""Corpus preprocessing pipeline: filter raw documents, redact secrets, and tokenize the remaining text.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. All stages process long texts
without truncation, return no rows for empty input, handle duplicate rows consistently, and pass other columns through
unchanged regardless of their names or null values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemewatch.llm import bpe, decontamination, secret_scan, simhash, toxicity
from schemewatch.llm.corpus import Corpus, load_default_vocabulary
from schemewatch.operators.frames import ensure_parallelism
from schemewatch.storage.scratch import new_scratch_path, temporary_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus's severity labels.

    Null and empty texts are kept, and nothing is dropped if there are no labels. A long text is dropped if any of its
    passages scores high enough for toxicity.
    """
    corpus = Corpus(spark, data_dir)
    return toxicity.drop_toxic(
        docs,
        toxicity.fit_severity_model(
            corpus.table("documents"), corpus.severity_ratings()
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicates. Null and blank texts form one group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, Corpus(spark, data_dir).table("benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets with a marker and recompute `n_chars` if present. All rows are kept, including null texts."""
    redacted = secret_scan.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens`, and the round-trip check `decodes_to_text`. A null text has no tokens."""
    decoded = bpe.round_trip(docs, load_default_vocabulary())
    summary_cols = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "decodes_to_text": F.col("decoded_text") == F.coalesce("text", F.lit("")),
    }
    return decoded.withColumns(summary_cols).drop("decoded_text")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the corpus's documents.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back. Only the final output
    is retained.
    """
    docs = ensure_parallelism(Corpus(spark, data_dir).table("documents"))
    with temporary_folder(spark, "corpus-stages") as scratch_dir:
        for stage_number, (name, stage) in enumerate(STAGES, 1):
            output_path = (
                f"{scratch_dir}/{name}"
                if stage_number < len(STAGES)
                else new_scratch_path(spark, "corpus")
            )
            stage(spark, docs, data_dir).write.parquet(output_path)
            docs = spark.read.parquet(output_path)
    return docs
